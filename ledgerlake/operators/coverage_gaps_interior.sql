-- Gaps between consecutive ranges wholly inside the bounds, by the catalog's original rule.
WITH lw AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY dataset_id, ledger_start, ledger_end
                              ORDER BY created_at DESC, checksum DESC) AS rl,
           ROW_NUMBER() OVER (PARTITION BY dataset_id, ledger_start, ledger_end
                              ORDER BY created_at ASC, checksum ASC) AS rf
    FROM lineage_writes
), lineage AS (
    SELECT l.dataset_id, l.ledger_start, l.ledger_end, l.row_count, l.byte_size, l.checksum, l.prev_hash,
           f.storage_path, l.storage_uri, f.producer_version, f.producer_git_sha, f.source_type,
           f.source_location, l.created_at
    FROM lw l JOIN lw f
      ON l.dataset_id = f.dataset_id AND l.ledger_start = f.ledger_start AND l.ledger_end = f.ledger_end
     AND l.rl = 1 AND f.rf = 1
), bounds AS (
    SELECT d.dataset_id, e.ledger_start AS from_seq,
           CASE WHEN e.ledger_end <> 0 THEN e.ledger_end
                ELSE (SELECT max(l.ledger_end) FROM lineage l WHERE l.dataset_id = d.dataset_id) END AS to_seq
    FROM datasets d JOIN (SELECT DISTINCT * FROM era_configs) e
      ON e.network = d.network AND e.era_id = d.era_id AND e.version_label = d.version
), inside AS (
    SELECT l.dataset_id, l.ledger_start, l.ledger_end,
           lag(l.ledger_end) OVER (PARTITION BY l.dataset_id ORDER BY l.ledger_start, l.ledger_end) AS prev_end
    FROM lineage l JOIN bounds b ON b.dataset_id = l.dataset_id
    WHERE l.ledger_start >= b.from_seq AND l.ledger_end <= b.to_seq
)
SELECT dataset_id, prev_end + 1 AS gap_start, ledger_start - 1 AS gap_end FROM inside
WHERE prev_end IS NOT NULL AND prev_end + 1 <= ledger_start - 1
