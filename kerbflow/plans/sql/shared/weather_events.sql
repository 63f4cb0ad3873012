-- Timed and located weather records, without those whose id came before.
weather_events AS (
    SELECT *, date_trunc('hour', event_time)::TIMESTAMP AS hour_start
    FROM weather w
    WHERE event_time IS NOT NULL AND usable
        AND NOT EXISTS (SELECT 1 FROM weather_data earlier WHERE earlier.id = w.id AND earlier.seq < w.seq)
)
