"""I/O for files, versioned tables, databases and shared scratch storage."""
