"""Reports for finance, operations and marketing.

Each takes the session and the landing folder. Those that need dimensions or facts also take a
``warehouse`` folder to bring them up to date in; without one they derive them from the extracts.
"""
