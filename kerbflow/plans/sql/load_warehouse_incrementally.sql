-- uses: vehicle, enriched
SELECT * EXCLUDE (completed_at, seqs), if(completed_at < '2025-05-04 17:30:00', 1, 2) AS load_no
FROM enriched
