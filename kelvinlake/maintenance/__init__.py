"""Batch table maintenance jobs: merges, rebuilds, compaction and retention."""
