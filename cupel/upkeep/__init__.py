"""Table maintenance: retention, compaction and clustering."""
