-- uses: messages, topics, enriched_messages
WITH datasets AS (
    SELECT
        dataset,
        [name FOR name IN fields IF name <> 'location']
            || if('location' IN fields, ['latitude', 'longitude'], []) AS names,
        (SELECT count(*) FROM messages WHERE messages.topic = topics.topic) AS row_count
    FROM topics
    UNION ALL
    SELECT
        'enriched_data',
        [
            'deviceId', 'timestamp', 'latitude', 'longitude', 'speed', 'direction', 'temperature',
            'weatherCondition', 'emergency', 'emergencyStatus'
        ],
        count(*)
    FROM enriched_messages
)
SELECT
    dataset,
    list_position(names, column_name) AS column_no,
    column_name,
    CASE
        WHEN column_name = 'timestamp' THEN 'timestamp'
        WHEN column_name IN ('year', 'humidity') THEN 'int'
        WHEN column_name IN (
            'latitude', 'longitude', 'speed', 'temperature', 'precipitation', 'windSpeed', 'airQualityIndex'
        ) THEN 'double'
        ELSE 'string'
    END AS data_type,
    row_count
FROM (SELECT *, unnest(names) AS column_name FROM datasets)
