-- uses: messages, topics, enriched_messages
WITH stored AS (
    SELECT dataset, deviceId, "timestamp", if(dataset = 'gps_data', NULL, latitude + longitude) AS place
    FROM messages JOIN topics USING (topic)
    UNION ALL
    SELECT 'enriched_data', deviceId, "timestamp", latitude + longitude FROM enriched_messages
)
SELECT
    dataset,
    count(stored.dataset) AS row_count,
    count("timestamp") AS timed_rows,
    count(place) AS located_rows,
    count(DISTINCT deviceId) AS devices,
    min("timestamp") AS first_time,
    max("timestamp") AS last_time
FROM (SELECT dataset FROM topics UNION ALL SELECT 'enriched_data') LEFT JOIN stored USING (dataset)
GROUP BY ALL
