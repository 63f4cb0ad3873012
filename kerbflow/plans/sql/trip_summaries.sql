-- uses: vehicle, track, hops, trips
SELECT * FROM trips
