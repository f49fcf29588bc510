"""Cleaning plans: DataFrame transformations that build the clean and final tables from the raw tables."""
