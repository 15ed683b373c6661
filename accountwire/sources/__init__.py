"""Readers for tables, CSV folders, raw landing lines and published events."""
