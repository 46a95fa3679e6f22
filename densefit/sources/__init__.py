"""Readers and writers for text and packed point files, saved models, and state persisted across runs."""
