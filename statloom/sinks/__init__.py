"""Output sinks: Parquet folders, reports, working folders and incrementally updated tables."""
