"""Readers for stored tables and delimited text, and writers for reports."""
