"""Readers and writers for input tables, the warehouse, databases, CSV files and saved models."""
