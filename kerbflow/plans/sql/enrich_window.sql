-- uses: window_matches
SELECT * FROM window_matches
