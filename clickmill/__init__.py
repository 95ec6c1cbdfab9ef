"""Clickstream validation, warehousing, features and purchase prediction on Apache Spark."""
