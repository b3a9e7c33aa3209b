"""Reading and writing: landing tables, the published file format, stored tables."""
