"""Silver layer: typed, normalized records, deduplicated by event or customer."""
