"""Readers and writers for tables, topics, Avro folders, CSV files and paginated APIs."""
