"""Audit, clean and report on contact-centre data with Spark."""

__version__ = "0.1.0"
