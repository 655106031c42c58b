-- Stored bytes of each index entry in its network's p22 range; empty ranges reported.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), latest AS (
    SELECT path, arg_max_null(content, (modified_at, content IS NOT NULL)) AS content FROM ledger_files GROUP BY path
), req AS (
    SELECT network, ledger_start, ledger_end FROM (SELECT DISTINCT * FROM era_configs) AS era_configs WHERE era_id = 'p22'
), rows AS (
    SELECT i.network, i.path, i.seq, l.content,
           CASE WHEN l.content IS NULL THEN 'unreadable' END AS error
    FROM index_entries i JOIN req r ON r.network = i.network
    JOIN latest l ON l.path = i.path
    WHERE i.seq >= r.ledger_start AND (r.ledger_end = 0 OR i.seq <= r.ledger_end)
)
SELECT * FROM rows
UNION ALL
SELECT r.network, NULL, NULL, NULL, 'empty_range' FROM req r
WHERE r.network NOT IN (SELECT network FROM rows)
