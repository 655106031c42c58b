-- Per registered dataset with lineage: bounds, partition count, total rows and bytes.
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
)
SELECT l.dataset_id, d.network, d.era_id, d.version, min(l.ledger_start) AS min_ledger, max(l.ledger_end) AS max_ledger,
       count(*)::BIGINT AS partition_count, sum(l.row_count)::BIGINT AS total_rows, sum(l.byte_size)::BIGINT AS total_bytes
FROM lineage l JOIN datasets d ON d.dataset_id = l.dataset_id
GROUP BY l.dataset_id, d.network, d.era_id, d.version
