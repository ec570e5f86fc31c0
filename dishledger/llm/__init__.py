"""Text and embedding preprocessing for language model training.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Vector operators
take one with an integer ``vec_id`` and an ``embedding`` column. Unless documented otherwise, an
operator returns every input row, passes other columns through, and overwrites input columns that
share a name with an output column. Texts are never truncated, and empty input gives empty output.
"""
