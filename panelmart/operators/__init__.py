"""Generic DataFrame operators: joins, windows, top-k, quality checks, sequences."""
