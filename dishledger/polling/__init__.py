"""Poll the live source systems and write to the landing zone that all downstream jobs read."""
