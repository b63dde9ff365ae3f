"""Readers for the fleet tables, topics, route files and the operational database."""
