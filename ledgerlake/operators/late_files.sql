-- Listings below the highest sequence listed strictly earlier in their network.
WITH ents AS (
    SELECT l.path, l.modified_at,
           NULLIF(regexp_extract(l.path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(l.path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq
    FROM ledger_files l
), idx AS (
    SELECT * FROM ents WHERE seq IS NOT NULL AND seq <= 4294967295
)
SELECT a.network, a.path, a.seq, a.modified_at,
       (SELECT floor(epoch(a.modified_at) - epoch(min(c.modified_at))) FROM idx c
        WHERE c.network = a.network AND c.seq > a.seq)::BIGINT AS lag_seconds
FROM idx a
WHERE a.seq < (SELECT max(b.seq) FROM idx b WHERE b.network = a.network AND b.modified_at < a.modified_at)
