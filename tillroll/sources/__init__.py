"""Readers and writers for stored tables, raw input files, versioned tables and databases."""
