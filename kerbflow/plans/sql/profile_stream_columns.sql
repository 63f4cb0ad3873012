WITH cells AS (
    SELECT 'vehicle_data' AS dataset, *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM vehicle_data)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (seq, received_at)))
    UNION ALL
    SELECT 'gps_data', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM gps_data)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (seq, received_at)))
    UNION ALL
    SELECT 'traffic_data', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM traffic_data)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (seq, received_at)))
    UNION ALL
    SELECT 'weather_data', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM weather_data)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (seq, received_at)))
    UNION ALL
    SELECT 'emergency_data', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM emergency_data)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (seq, received_at)))
),
typed AS (
    SELECT
        dataset, column_name, cell.text, cell.kind = 'VARCHAR' AS is_text,
        if(cell.kind IN ('INTEGER', 'DOUBLE'), try_cast(cell.text AS DOUBLE), NULL) AS number
    FROM cells
)
SELECT
    dataset,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_rows,
    if(count(number) > 0, count(DISTINCT number), count(DISTINCT text)) AS distinct_values,
    if(is_text, count(*) FILTER (text = ''), NULL) AS empty_rows,
    if(is_text, max(length(text)), NULL)::INTEGER AS max_length,
    min(number) FILTER (NOT isnan(number)) AS min_value,
    max(number) FILTER (NOT isnan(number)) AS max_value
FROM typed
GROUP BY dataset, column_name, is_text
