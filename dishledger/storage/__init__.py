"""Storage for tables, cursors and intermediate results."""
