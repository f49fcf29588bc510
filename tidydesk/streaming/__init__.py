"""Streaming jobs that clean data and update KPIs and alerts as raw files arrive."""
