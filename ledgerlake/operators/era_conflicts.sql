-- Overlapping eras and unbounded eras that are not last, per network.
WITH e AS (
    SELECT network, era_id, ledger_end,
           lead(ledger_start) OVER (PARTITION BY network ORDER BY ledger_start, era_id) AS next_start,
           lead(era_id) OVER (PARTITION BY network ORDER BY ledger_start, era_id) AS next_era_id
    FROM (SELECT DISTINCT * FROM era_configs) AS era_configs
)
SELECT network, era_id, next_era_id, 'overlap' AS problem FROM e
WHERE next_start IS NOT NULL AND (ledger_end = 0 OR ledger_end >= next_start)
UNION ALL
SELECT network, era_id, next_era_id, 'open_not_last' FROM e
WHERE next_start IS NOT NULL AND ledger_end = 0
