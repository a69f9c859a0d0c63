"""I/O for input files, stored tables, temporary storage and relational databases."""
