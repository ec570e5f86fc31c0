"""Dimension and fact tables.

These are loaded from the landed extracts because staging keeps only each record's latest state.
Name histories, first versions and load order require every ingested version.
"""
