-- Every sequence between each network's lowest and highest indexed sequence, by computed name.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), b AS (
    SELECT network, min(seq) AS lo, max(seq) AS hi FROM index_entries GROUP BY network
), expected AS (
    SELECT network, x AS seq, (x // 64000) * 64000 AS a FROM b, LATERAL (SELECT unnest(range(lo, hi + 1)) AS x)
), named AS (
    SELECT network, seq,
           'file:///srv/archives/' || network || '/ledgers/' || printf('%08X', 4294967295 - a) || '--' || a || '-' ||
           (a + 63999) || '/' || printf('%08X', 4294967295 - seq) || '--' || seq || '.xdr.zst' AS path
    FROM expected
), latest AS (
    SELECT path, arg_max_null(content, (modified_at, content IS NOT NULL)) AS content FROM ledger_files GROUP BY path
)
SELECT n.network, n.seq, n.path, l.path IS NOT NULL AS found, l.content
FROM named n LEFT JOIN latest l ON l.path = n.path
