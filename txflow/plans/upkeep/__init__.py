"""Table maintenance: merges, compaction and partition reprocessing."""
