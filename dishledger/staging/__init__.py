"""The staging layer: the current state of each source record, still in its raw form."""
