"""Bronze: records stored as received, with quality flags and lineage."""
