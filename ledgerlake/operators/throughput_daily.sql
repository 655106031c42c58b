-- Successful partition runs per network and UTC completion day.
WITH ok AS (
    SELECT network, CAST(timezone('UTC', finished_at) AS DATE) AS day, row_count, byte_size,
           COALESCE(build_seconds, 0) + COALESCE(upload_seconds, 0) + COALESCE(commit_seconds, 0) AS busy
    FROM run_log WHERE status = 'ok'
)
SELECT network, day, count(*)::BIGINT AS partitions, sum(row_count)::BIGINT AS ledgers,
       sum(byte_size)::BIGINT AS bytes, sum(busy) AS busy_seconds,
       CASE WHEN sum(busy) <> 0 THEN sum(row_count) / sum(busy) END AS ledgers_per_second
FROM ok GROUP BY network, day
