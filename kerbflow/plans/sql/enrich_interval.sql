-- uses: interval_matches
SELECT * FROM interval_matches
