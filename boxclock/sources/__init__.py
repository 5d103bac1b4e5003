"""I/O for CSV source files, raw tables, the warehouse and its run log."""
