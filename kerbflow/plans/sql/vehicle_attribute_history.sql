WITH kept AS (
    SELECT device_id, event_time, make, model, model_year, lower(trim(fuel_type, ' ')) AS fuel_type
    FROM vehicle_data
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
        AND model_year IS NOT NULL AND trim(fuel_type, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
flagged AS (
    SELECT
        *,
        (make, model, model_year, fuel_type) IS DISTINCT FROM
            lag((make, model, model_year, fuel_type)) OVER (PARTITION BY device_id ORDER BY event_time) AS changed
    FROM kept
),
numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY device_id ORDER BY event_time)::INTEGER AS version_no
    FROM flagged
)
SELECT
    device_id, version_no, make, model, model_year, fuel_type,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS readings
FROM numbered
GROUP BY device_id, version_no, make, model, model_year, fuel_type
