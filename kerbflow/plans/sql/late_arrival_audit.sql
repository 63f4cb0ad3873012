-- uses: arrivals
WITH replayed AS (
    SELECT
        *,
        max(event_time) OVER (
            PARTITION BY dataset ORDER BY time_bucket(INTERVAL 2 MINUTE, received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 2 MINUTE PRECEDING
        ) AS frontier
    FROM arrivals
),
judged AS (
    SELECT *, event_time <= frontier - to_minutes(delay_minutes) AS late
    FROM (SELECT *, unnest([2, 10, 60]) AS delay_minutes FROM replayed)
)
SELECT
    dataset,
    delay_minutes,
    received_at::DATE AS arrival_date,
    count(*) AS row_count,
    count(*) - count(event_time) AS untimed_rows,
    count(*) FILTER (late) AS late_rows,
    count(DISTINCT device_id) FILTER (late) AS late_devices
FROM judged
GROUP BY ALL
