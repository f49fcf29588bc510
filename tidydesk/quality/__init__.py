"""Data quality: raw data audits, post-cleaning validation, and reports on dropped rows and defaulted values."""
