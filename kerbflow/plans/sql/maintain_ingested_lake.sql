-- uses: messages, topics, enriched_messages, resumed_watermark
SELECT *, load_no = 2 AND "timestamp" <= (SELECT watermark FROM resumed_watermark) AS repaired
FROM (
    SELECT * EXCLUDE (same_device, completed_at), min(if(completed_at < '2025-05-06 17:30:00', 1, 2)) AS load_no
    FROM enriched_messages
    WHERE same_device
    GROUP BY ALL
)
