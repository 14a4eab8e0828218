"""Readers for archive folders and document folders, as Spark data sources."""
