"""Spark ETL for video and channel metadata, from raw API responses to a star schema and reports."""
