"""I/O for input data, stored tables, predictions and intermediate data."""
