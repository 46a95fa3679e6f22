"""Queries that parse, generate and convert point sets in text and packed binary formats."""
