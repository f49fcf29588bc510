"""KPI tables and dashboard datasets, computed from the clean tables."""
