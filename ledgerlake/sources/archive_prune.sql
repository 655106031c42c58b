-- Range directories that can hold ledgers of each network's p22 range.
WITH dirs AS (
    SELECT DISTINCT NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM ledger_files
), parsed AS (
    SELECT network, range_dir,
           TRY_CAST(NULLIF(regexp_extract(range_dir, '^[A-Fa-f0-9]+--([0-9]+)-([0-9]+)$', 1), '') AS BIGINT) AS dir_start,
           TRY_CAST(NULLIF(regexp_extract(range_dir, '^[A-Fa-f0-9]+--([0-9]+)-([0-9]+)$', 2), '') AS BIGINT) AS dir_end
    FROM dirs
)
SELECT p.network, p.range_dir, p.dir_start, p.dir_end
FROM parsed p JOIN (SELECT DISTINCT * FROM era_configs) e ON e.network = p.network AND e.era_id = 'p22'
WHERE p.dir_start IS NOT NULL AND p.dir_end >= e.ledger_start AND (e.ledger_end = 0 OR p.dir_start <= e.ledger_end)
