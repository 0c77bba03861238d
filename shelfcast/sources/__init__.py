"""Readers of the raw tables and the saved-table helpers."""
