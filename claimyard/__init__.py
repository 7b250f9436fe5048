"""Claimyard: a PySpark data warehouse and reporting library for healthcare provider spending."""

__version__ = "0.1.0"
