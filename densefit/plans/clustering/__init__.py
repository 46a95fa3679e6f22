"""Queries that fit, evaluate and apply k-means models."""
