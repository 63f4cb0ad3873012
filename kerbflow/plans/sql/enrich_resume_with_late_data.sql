-- uses: messages, topics, enriched_messages, resumed_watermark
SELECT * EXCLUDE (same_device, completed_at)
FROM enriched_messages
WHERE same_device AND (completed_at < '2025-05-06 17:30:00' OR "timestamp" > (SELECT watermark FROM resumed_watermark))
