"""Table schemas, input folders, CSV I/O and the result table store."""
