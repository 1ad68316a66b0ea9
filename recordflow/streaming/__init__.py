"""Structured Streaming jobs that keep ledgers and reports current."""
