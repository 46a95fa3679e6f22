"""Queries that fit, evaluate and apply linear models."""
