-- Every message with the fields of all topics, decoded. The body is null unless it is one JSON object.
texts AS MATERIALIZED (
    SELECT *, try(decode(msg_value)) AS text FROM topic_messages
),
bodies AS MATERIALIZED (
    SELECT *, if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, NULL)::JSON AS body FROM texts
),
numbers AS (
    SELECT
        seq,
        map(list(key), list(value::DOUBLE)) AS doubles,
        map(list(key), list(if(type <> 'DOUBLE', try_cast(value AS INTEGER), NULL))) AS integers
    FROM bodies, json_each(body)
    WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY seq
),
messages AS (
    SELECT
        bodies.*,
        body ->> 'id' AS id,
        body ->> 'deviceId' AS deviceId,
        CASE
            WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp((body ->> 'timestamp')::BIGINT * 1000000)
            WHEN regexp_matches(body ->> 'timestamp', '(Z|[+-]\d\d:\d\d)$')
                THEN make_timestamp(epoch_us(try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)))
            ELSE try_cast(body ->> 'timestamp' AS TIMESTAMP)
        END AS "timestamp",
        body ->> 'location' AS location,
        try_cast(trim(split_part(translate(location, '()', ''), ',', 1)) AS DOUBLE) AS latitude,
        try_cast(trim(split_part(translate(location, '()', ''), ',', 2)) AS DOUBLE) AS longitude,
        doubles['speed'] AS speed,
        body ->> 'direction' AS direction,
        body ->> 'make' AS make,
        body ->> 'model' AS model,
        integers['year'] AS "year",
        body ->> 'fuelType' AS fuelType,
        body ->> 'vehicleType' AS vehicleType,
        body ->> 'cameraId' AS cameraId,
        body ->> 'snapshot' AS "snapshot",
        doubles['temperature'] AS temperature,
        body ->> 'weatherCondition' AS weatherCondition,
        doubles['precipitation'] AS precipitation,
        doubles['windSpeed'] AS windSpeed,
        integers['humidity'] AS humidity,
        doubles['airQualityIndex'] AS airQualityIndex,
        body ->> 'incidentId' AS incidentId,
        body ->> 'type' AS "type",
        body ->> 'status' AS status,
        body ->> 'description' AS description
    FROM bodies LEFT JOIN numbers USING (seq)
)
