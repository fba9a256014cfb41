"""Readers and writers: the credit tables, CSV extracts and CSV exports."""
