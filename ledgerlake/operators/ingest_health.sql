-- Health status and alerts per configured key at as_of = 2024-07-01T00:00:00Z.
WITH keys AS (
    SELECT DISTINCT network, era_id, version_label FROM (SELECT DISTINCT * FROM era_configs) AS era_configs
), cp AS (
    SELECT network, era_id, version_label, max(updated_at) AS seen FROM checkpoints
    WHERE last_committed_ledger > 0 GROUP BY network, era_id, version_label
), speed AS (
    SELECT network, era_id, version_label,
           COALESCE(sum(row_count) FILTER (WHERE status = 'ok'), 0) AS ledgers,
           sum(COALESCE(build_seconds, 0) + COALESCE(upload_seconds, 0) + COALESCE(commit_seconds, 0))
               FILTER (WHERE status = 'ok') AS busy,
           bool_or(status = 'failed') AS any_failed
    FROM run_log GROUP BY network, era_id, version_label
), j AS (
    SELECT k.*, floor((epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch(cp.seen)) / 60) AS age_minutes,
           s.any_failed, CASE WHEN s.busy > 0 THEN s.ledgers / s.busy END AS lps
    FROM keys k LEFT JOIN cp USING (network, era_id, version_label) LEFT JOIN speed s USING (network, era_id, version_label)
)
SELECT network, era_id, version_label, age_minutes::BIGINT AS age_minutes,
       CASE WHEN age_minutes IS NULL THEN 'CRITICAL' WHEN age_minutes > 60 THEN 'WARNING' ELSE 'OK' END AS status,
       list_sort(list_filter([CASE WHEN age_minutes > 30 THEN 'stale_checkpoint' END,
                              CASE WHEN any_failed THEN 'partition_errors' END,
                              CASE WHEN lps < 10 THEN 'slow' END], lambda x: x IS NOT NULL)) AS alerts
FROM j
