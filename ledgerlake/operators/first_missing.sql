-- First missing, or first duplicated plus one, sequence of each network's p22 range.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), top AS (
    SELECT network, max(seq) AS max_seq FROM index_entries GROUP BY network
), req AS (
    SELECT e.network, e.ledger_start AS range_start,
           CASE WHEN e.ledger_end = 0 THEN t.max_seq ELSE e.ledger_end END AS range_end
    FROM (SELECT DISTINCT * FROM era_configs) e LEFT JOIN top t ON t.network = e.network WHERE e.era_id = 'p22'
), expected AS (
    SELECT network, x FROM req, LATERAL (SELECT unnest(range(range_start, range_end + 1)) AS x)
    WHERE range_end IS NOT NULL
), inr AS (
    SELECT r.network, i.seq FROM req r JOIN index_entries i
      ON i.network = r.network AND i.seq BETWEEN r.range_start AND r.range_end
), missing AS (
    SELECT e.network, min(e.x) AS m FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM inr WHERE inr.network = e.network AND inr.seq = e.x)
    GROUP BY e.network
), dups AS (
    SELECT network, min(seq) + 1 AS d FROM (
        SELECT network, seq FROM inr GROUP BY network, seq HAVING count(*) > 1) GROUP BY network
), have AS (
    SELECT network, count(*) AS n FROM inr GROUP BY network
)
SELECT r.network, r.range_start, r.range_end,
       (CASE WHEN h.n IS NULL THEN r.range_start
             ELSE COALESCE(least(m.m, d.d), m.m, d.d, 0) END)::BIGINT AS first_missing
FROM req r LEFT JOIN have h ON h.network = r.network LEFT JOIN missing m ON m.network = r.network
LEFT JOIN dups d ON d.network = r.network
