-- uses: messages, topics
WITH entries AS (
    SELECT topic, received_at, entry.key, entry.type
    FROM bodies, json_each(body) entry
    QUALIFY row_number() OVER (PARTITION BY seq, entry.key ORDER BY entry.id DESC) = 1
)
SELECT
    topic,
    key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_kind,
    count(*) AS messages,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    coalesce(key IN fields, false) AS declared
FROM entries LEFT JOIN topics USING (topic)
GROUP BY ALL
