"""Readers and writers for tables, input text files, models and published outputs."""
