"""Table I/O: input files, catalog entries, file sizing and scratch space."""
