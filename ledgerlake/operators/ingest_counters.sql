-- Per dataset key of the run log: partition counts by outcome, ledgers, last sequence, retries,
-- failures by error kind and ledgers per second of busy time (a step not reached adds no time).
WITH keys AS (
    SELECT network, era_id, version_label,
           count(*) FILTER (WHERE status = 'ok') AS processed,
           count(*) FILTER (WHERE status = 'skipped') AS skipped,
           count(*) FILTER (WHERE status = 'failed') AS failed,
           sum(row_count) FILTER (WHERE status = 'ok') AS ledgers,
           max(ledger_end) FILTER (WHERE status = 'ok') AS last_sequence,
           sum(attempts - 1) AS retries,
           sum(COALESCE(build_seconds, 0) + COALESCE(upload_seconds, 0) + COALESCE(commit_seconds, 0))
               FILTER (WHERE status = 'ok') AS busy
    FROM run_log GROUP BY network, era_id, version_label
), kinds AS (
    SELECT network, era_id, version_label, map(list(error_kind), list(n)) AS errors_by_kind
    FROM (SELECT network, era_id, version_label, error_kind, count(*) AS n FROM run_log
          WHERE status = 'failed' AND error_kind IS NOT NULL GROUP BY ALL)
    GROUP BY network, era_id, version_label
)
SELECT k.network, k.era_id, k.version_label, k.processed, k.skipped, k.failed,
       COALESCE(k.ledgers, 0)::BIGINT AS ledgers, k.last_sequence, k.retries::BIGINT AS retries,
       COALESCE(e.errors_by_kind, MAP {}) AS errors_by_kind,
       CASE WHEN k.busy > 0 THEN COALESCE(k.ledgers, 0) / k.busy END AS ledgers_per_second
FROM keys k LEFT JOIN kinds e ON e.network = k.network AND e.era_id = k.era_id AND e.version_label = k.version_label
