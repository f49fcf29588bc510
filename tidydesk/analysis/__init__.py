"""Analyses of customers, agents and teams over time and across tables."""
