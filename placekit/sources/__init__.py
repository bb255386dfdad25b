"""Readers for tables, raw files and settings, and writers for results."""
