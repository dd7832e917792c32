"""Readers for corpora and run records, and table storage for job outputs."""
