"""Structured Streaming ingestion of export files into the RAW layer."""
