WITH records AS (
    SELECT DISTINCT * EXCLUDE (seq, received_at) FROM traffic_data WHERE camera_id IS NOT NULL
),
checked AS (
    SELECT
        camera_id,
        coalesce("snapshot", '') = '' AS is_missing,
        regexp_extract("snapshot", '^data:image/[a-z]+;base64,([A-Za-z0-9+/]+={0,2})$', 1) AS candidate,
        if(candidate <> '' AND length(candidate) % 4 = 0, candidate, NULL) AS payload,
        length(rtrim(payload, '=')) * 6 // 8 AS bytes,
        count(payload) OVER (PARTITION BY camera_id, payload) AS repeats
    FROM records
)
SELECT
    camera_id,
    count(*) AS records,
    count(*) FILTER (is_missing) AS missing,
    count(payload) AS well_formed,
    count(*) FILTER (NOT is_missing AND payload IS NULL) AS malformed,
    coalesce(sum(bytes), 0)::BIGINT AS image_bytes,
    coalesce(max(bytes), 0) AS largest_bytes,
    count(DISTINCT payload) AS distinct_images,
    max(repeats) AS most_repeats
FROM checked
GROUP BY ALL
