-- Cumulative doubling-bucket counts per network and metric, +Infinity last.
WITH metrics(metric, first_bound, n) AS (
    VALUES ('build_seconds', 0.1, 10), ('upload_seconds', 0.01, 12), ('commit_seconds', 0.1, 12),
           ('row_count', 100.0, 10), ('byte_size', 1024.0, 15)
), grid AS (
    SELECT metric, first_bound * pow(2, i) AS upper_bound FROM metrics, LATERAL (SELECT unnest(range(0, n)) AS i)
    UNION ALL SELECT metric, 'Infinity'::DOUBLE FROM metrics
), vals AS (
    SELECT network, 'build_seconds' AS metric, build_seconds::DOUBLE AS v FROM run_log WHERE status = 'ok'
    UNION ALL SELECT network, 'upload_seconds', upload_seconds::DOUBLE FROM run_log WHERE status = 'ok'
    UNION ALL SELECT network, 'commit_seconds', commit_seconds::DOUBLE FROM run_log WHERE status = 'ok'
    UNION ALL SELECT network, 'row_count', row_count::DOUBLE FROM run_log WHERE status = 'ok'
    UNION ALL SELECT network, 'byte_size', byte_size::DOUBLE FROM run_log WHERE status = 'ok'
), present AS (
    SELECT * FROM vals WHERE v IS NOT NULL
)
SELECT p.network, g.metric, g.upper_bound, count(*) FILTER (WHERE p.v <= g.upper_bound)::BIGINT AS cumulative_count
FROM (SELECT DISTINCT network, metric FROM present) n
JOIN grid g ON g.metric = n.metric
JOIN present p ON p.network = n.network AND p.metric = n.metric
GROUP BY p.network, g.metric, g.upper_bound
