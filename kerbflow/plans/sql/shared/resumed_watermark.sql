-- The enrichment's watermark after the messages of the first run.
resumed_watermark AS (
    SELECT if(bool_or(watermark IS NULL), '1970-01-01'::TIMESTAMP, min(watermark)) AS watermark
    FROM (
        SELECT date_trunc('millisecond', max("timestamp")) - INTERVAL 2 MINUTE AS watermark
        FROM topics
        LEFT JOIN messages m ON m.topic = topics.topic AND received_at < '2025-05-06 17:30:00'
        WHERE topics.topic IN ('vehicle_data', 'weather_data', 'emergency_data')
        GROUP BY topics.topic
    )
)
