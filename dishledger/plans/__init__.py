"""Load plans, and scenarios that exercise them across multiple runs."""
