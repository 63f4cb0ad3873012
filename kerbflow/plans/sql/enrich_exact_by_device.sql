-- uses: vehicle, enriched
SELECT * EXCLUDE (completed_at, seqs) FROM enriched
