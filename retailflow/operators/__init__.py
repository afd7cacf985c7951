"""DataFrame transforms. They take and return DataFrames and do no I/O."""
