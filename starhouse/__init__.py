"""Starhouse: Apache Spark ETL from messy shop exports to a validated star-schema warehouse."""

__version__ = "0.1.0"
