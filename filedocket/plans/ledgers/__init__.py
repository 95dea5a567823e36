"""Maintain and audit the ledgers of loaded files."""
