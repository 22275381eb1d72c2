"""I/O for log files, input tables, stored results and scratch space."""
