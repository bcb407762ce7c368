"""A parcel-delivery data warehouse on Spark, with a star schema, audits and a Data Vault."""

__version__ = "0.1.0"
