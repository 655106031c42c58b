-- Index entries of mainnet from its lowest sequence + 10 to + 2009.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), lo AS (
    SELECT min(seq) + 10 AS s FROM index_entries WHERE network = 'mainnet'
)
SELECT i.path, i.seq FROM index_entries i, lo
WHERE i.network = 'mainnet' AND i.seq BETWEEN lo.s AND lo.s + 1999
