-- Each network's indexed range (lowest to highest ledger file sequence) split at era boundaries.
WITH idx AS (
    SELECT NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq
    FROM (SELECT DISTINCT path FROM ledger_files)
), req AS (
    SELECT network, min(seq) AS rs, max(seq) AS re
    FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295 GROUP BY network
), pieces AS (
    SELECT r.network, e.era_id, r.rs, r.re, greatest(r.rs, e.ledger_start) AS piece_start,
           least(r.re, CASE WHEN e.ledger_end = 0 THEN r.re ELSE e.ledger_end END) AS piece_end,
           row_number() OVER () AS piece_id
    FROM req r JOIN (SELECT DISTINCT * FROM era_configs) e ON e.network = r.network
), kept AS (
    SELECT * FROM pieces WHERE piece_start <= piece_end
), cover AS (
    SELECT network, sum(piece_end - piece_start + 1) = min(re - rs + 1) AS exact FROM kept GROUP BY network
), twice AS (
    SELECT DISTINCT a.network FROM kept a JOIN kept b
      ON a.network = b.network AND a.piece_id <> b.piece_id
     AND a.piece_start <= b.piece_end AND b.piece_start <= a.piece_end
)
SELECT k.network, k.era_id, k.piece_start, k.piece_end, c.exact AND t.network IS NULL AS covered
FROM kept k JOIN cover c ON c.network = k.network LEFT JOIN twice t ON t.network = k.network
UNION ALL
SELECT r.network, NULL, NULL, NULL, false FROM req r WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.network = r.network)
