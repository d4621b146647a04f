"""Reading and writing tables, delimited files and intermediate results."""
