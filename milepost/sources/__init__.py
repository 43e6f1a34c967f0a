"""I/O for input tables, report files, CSV results, versioned tables and scratch storage."""
