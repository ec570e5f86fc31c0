"""A food-delivery data warehouse on PySpark: staging, snowflake schema, payout marts and reports."""

__version__ = "0.1.0"
