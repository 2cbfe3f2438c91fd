"""A layered (bronze, silver, gold) data platform for retail banking data, built on PySpark."""

__version__ = "0.1.0"
