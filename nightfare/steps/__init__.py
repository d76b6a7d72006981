"""Standalone jobs for each intermediate result of a run, used to trace a price's lineage."""
