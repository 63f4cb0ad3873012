-- uses: messages, topics
SELECT
    run_no,
    dataset,
    count(seq) AS row_count,
    count(seq) - lag(count(seq), 1, 0) OVER (PARTITION BY dataset ORDER BY run_no) AS rows_added,
    count(DISTINCT id) AS distinct_ids,
    count(seq) - count("timestamp") AS untimed_rows,
    max("timestamp") AS last_time
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM topics) runs
LEFT JOIN messages m ON m.topic = runs.topic AND (run_no > 1 OR received_at < '2025-05-06 17:30:00')
GROUP BY run_no, dataset
