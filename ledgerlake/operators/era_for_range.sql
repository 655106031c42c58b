-- The one era holding both ends of each lineage range (lowest-start era per end).
WITH r AS (
    SELECT DISTINCT d.network, l.ledger_start, l.ledger_end
    FROM lineage_writes l JOIN datasets d ON d.dataset_id = l.dataset_id
), s AS (
    SELECT r.network, r.ledger_start, r.ledger_end,
           (SELECT arg_min(e.era_id, (e.ledger_start, e.era_id)) FROM (SELECT DISTINCT * FROM era_configs) e WHERE e.network = r.network
              AND e.ledger_start <= r.ledger_start AND (e.ledger_end = 0 OR r.ledger_start <= e.ledger_end)) AS a,
           (SELECT arg_min(e.era_id, (e.ledger_start, e.era_id)) FROM (SELECT DISTINCT * FROM era_configs) e WHERE e.network = r.network
              AND e.ledger_start <= r.ledger_end AND (e.ledger_end = 0 OR r.ledger_end <= e.ledger_end)) AS b
    FROM r
)
SELECT network, ledger_start, ledger_end,
       CASE WHEN a IS NULL OR b IS NULL THEN 'no_era' WHEN a <> b THEN 'spans_eras' ELSE 'ok' END AS status,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL AND a = b THEN a END AS era_id
FROM s
