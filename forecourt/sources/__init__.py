"""I/O for input tables, incoming CSV files, published results and scratch storage."""
