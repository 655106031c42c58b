-- Archive files each counted checkpoint still has to process.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), cp AS (
    SELECT c.copier_id, c.network, c.era_id, e.ledger_start, e.ledger_end,
           greatest(e.ledger_start, c.last_committed_ledger + 1) AS resume_from
    FROM checkpoints c JOIN (SELECT DISTINCT * FROM era_configs) e
      ON e.network = c.network AND e.era_id = c.era_id AND e.version_label = c.version_label
    WHERE c.last_committed_ledger > 0
)
SELECT cp.copier_id, cp.network, cp.era_id, cp.resume_from, i.path, i.seq
FROM cp JOIN index_entries i ON i.network = cp.network
WHERE i.seq >= cp.ledger_start AND (cp.ledger_end = 0 OR i.seq <= cp.ledger_end) AND i.seq >= cp.resume_from
