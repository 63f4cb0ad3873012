-- uses: messages, enriched_messages
SELECT * EXCLUDE (same_device, completed_at) FROM enriched_messages
