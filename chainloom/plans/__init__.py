"""Table definitions: lazy transformations from raw rows to transfers, facts and marts."""
