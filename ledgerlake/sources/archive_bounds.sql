-- Per configured or indexed network: distinct indexed paths and sequence bounds, 0 when none.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), nets AS (
    SELECT network FROM (SELECT DISTINCT * FROM era_configs) AS era_configs UNION SELECT network FROM index_entries
)
SELECT n.network, COALESCE(count(DISTINCT i.path), 0)::BIGINT AS file_count,
       COALESCE(min(i.seq), 0)::BIGINT AS min_seq, COALESCE(max(i.seq), 0)::BIGINT AS max_seq
FROM nets n LEFT JOIN index_entries i ON i.network = n.network
GROUP BY n.network
