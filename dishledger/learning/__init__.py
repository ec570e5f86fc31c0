"""Machine learning models trained on the extracts.

Each job writes its model and a ``quality.json`` to the new folder ``output``, or to a scratch
folder if none is given. High-cardinality parameters, such as per-courier or per-product values,
are stored as tables and joined rather than sent to every task as vectors.
"""
