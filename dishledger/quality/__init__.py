"""Data-quality reports on the extracts and the marts."""
