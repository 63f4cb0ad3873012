-- Each incident's earliest active report.
openings AS (
    SELECT * FROM emergency
    WHERE incident_id IS NOT NULL AND event_time IS NOT NULL AND status = 'Active'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time, seq) = 1
)
