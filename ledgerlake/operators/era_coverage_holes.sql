-- Runs of consecutive indexed sequences that lie in no era of their network.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), orphan AS (
    SELECT DISTINCT i.network, i.seq FROM index_entries i
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM era_configs) e WHERE e.network = i.network AND e.ledger_start <= i.seq
                      AND (e.ledger_end = 0 OR i.seq <= e.ledger_end))
), g AS (
    SELECT network, seq, seq - ROW_NUMBER() OVER (PARTITION BY network ORDER BY seq) AS grp FROM orphan
)
SELECT network, min(seq) AS first_seq, max(seq) AS last_seq, count(*)::BIGINT AS ledger_count
FROM g GROUP BY network, grp
