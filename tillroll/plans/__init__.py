"""Multi-step jobs that write tables: layers, extracts, merges and incremental refresh."""
