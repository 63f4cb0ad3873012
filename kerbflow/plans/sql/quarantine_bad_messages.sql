-- uses: messages, topics
SELECT
    seq,
    topic,
    coalesce(octet_length(msg_value), 0)::INTEGER AS value_bytes,
    CASE
        WHEN dataset IS NULL THEN 'unknown_topic'
        WHEN value_bytes = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN id IS NULL THEN 'no_id'
        WHEN deviceId IS NULL THEN 'no_device'
        WHEN "timestamp" IS NULL THEN 'no_timestamp'
        WHEN topic <> 'gsp_data' AND (
            latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
        ) IS NOT TRUE THEN 'bad_position'
        WHEN topic IN ('vehicle_data', 'gsp_data') AND (speed BETWEEN 0 AND 250) IS NOT TRUE THEN 'bad_speed'
    END AS reason
FROM messages LEFT JOIN topics USING (topic)
WHERE reason IS NOT NULL
