-- uses: messages, topics
WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, received_at) AS window_start FROM messages SEMI JOIN topics USING (topic)
),
windows AS (
    SELECT
        window_start,
        topic,
        count(seq) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(seq) - count("timestamp") AS untimed_messages,
        count(*) FILTER (received_at > "timestamp" + INTERVAL 120 SECOND) AS late_messages,
        max(max("timestamp")) OVER (PARTITION BY topic ORDER BY window_start) AS newest_time
    FROM (SELECT DISTINCT window_start, topics.topic FROM arrivals, topics) LEFT JOIN arrivals USING (window_start, topic)
    GROUP BY window_start, topic
)
SELECT
    *,
    (epoch_us(window_start + INTERVAL 2 MINUTE) - epoch_us(newest_time)) / 1e6 AS lag_seconds,
    CASE
        WHEN messages = 0 THEN 'silent'
        WHEN 2 * untimed_messages > messages THEN 'unreadable'
        WHEN 2 * late_messages > messages THEN 'behind'
    END AS alert
FROM windows
