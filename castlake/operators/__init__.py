"""Table-level operators: integrity checks, surrogate ids, defaults, merges, sampling, deletes."""
