"""Generic table operators: scans, one-row-per-key, ranking, paging, id
assignment and change primitives."""
