"""Reports on district submissions and load throughput."""
