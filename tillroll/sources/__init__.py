"""Reading input tables, parsing uploaded CSV lines, and exact CSV reads and writes."""
