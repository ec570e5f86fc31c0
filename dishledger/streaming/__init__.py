"""Structured Streaming versions of the loads.

One late rating can re-price a whole month and duplicates can arrive weeks later, so no watermark
would be safe. State is kept in the warehouse tables instead: each micro-batch goes through the same
idempotent merges as a batch load, and Spark's checkpoint replaces the cursor.
"""
