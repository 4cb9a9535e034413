"""Spark ETL jobs that load a creature catalog from a REST API through CSV, staging and core layers into data marts."""
