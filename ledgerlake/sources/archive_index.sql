-- Ledger files of the listing: one row per distinct path with a ledger file name.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
)
SELECT path, network, seq, range_dir,
       TRY_CAST(NULLIF(regexp_extract(range_dir, '^[A-Fa-f0-9]+--([0-9]+)-([0-9]+)$', 1), '') AS BIGINT) AS dir_start,
       TRY_CAST(NULLIF(regexp_extract(range_dir, '^[A-Fa-f0-9]+--([0-9]+)-([0-9]+)$', 2), '') AS BIGINT) AS dir_end
FROM index_entries
