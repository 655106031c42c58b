-- Attempts and outcome of every range in the run log.
WITH r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY network, era_id, version_label, ledger_start, ledger_end
                                 ORDER BY (status <> 'skipped') DESC, finished_at DESC, (status = 'ok') DESC) AS fin
    FROM run_log
)
SELECT network, era_id, version_label, ledger_start, ledger_end, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failures, sum(attempts)::BIGINT AS total_attempts,
       max(status) FILTER (WHERE fin = 1) AS final_status,
       COALESCE(min(finished_at) FILTER (WHERE status = 'failed') < max(finished_at) FILTER (WHERE status = 'ok'), false)
           AS recovered,
       arg_min(error_kind, finished_at) FILTER (WHERE status = 'failed') AS first_error_kind
FROM r GROUP BY network, era_id, version_label, ledger_start, ledger_end
