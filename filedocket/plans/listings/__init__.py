"""Ingest, validate and maintain listings."""
