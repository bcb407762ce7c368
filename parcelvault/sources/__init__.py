"""Read input tables, and store tables and intermediate results on a shared file system."""
