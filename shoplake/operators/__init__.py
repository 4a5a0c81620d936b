"""Transforms from DataFrames to DataFrames: cleaning, checks, the star model and
its measures.  They do no I/O, so the same code runs over snapshots, the lake or
test rows."""
