-- Per dataset the lineage row with the highest ledger_end; missing text read as ''.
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
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id ORDER BY ledger_end DESC, created_at DESC,
                                 ledger_start DESC) AS r
    FROM lineage
)
SELECT dataset_id, ledger_start, ledger_end, row_count, byte_size, checksum, COALESCE(prev_hash, '') AS prev_hash,
       storage_path, COALESCE(storage_uri, '') AS storage_uri, producer_version,
       COALESCE(producer_git_sha, '') AS producer_git_sha, COALESCE(source_type, '') AS source_type,
       COALESCE(source_location, '') AS source_location
FROM ranked WHERE r = 1
