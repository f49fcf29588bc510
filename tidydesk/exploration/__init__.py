"""Exploratory statistics and chart data for the clean tables."""
