"""I/O for the inbox, dated snapshots, stored and curated tables, and scratch space."""
