"""Warehouse storage, table builders, loads and reports."""
