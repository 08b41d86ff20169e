"""Writers: committed snapshots, per-year partitions and gated publication."""
