"""Idempotent table maintenance jobs: compaction, merges, repairs and upserts."""
