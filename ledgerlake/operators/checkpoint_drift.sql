-- Each checkpoint against the catalog.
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
), ds AS (
    SELECT network, era_id, version, min(dataset_id) AS dataset_id FROM datasets GROUP BY network, era_id, version
), j AS (
    SELECT c.copier_id, d.dataset_id, c.last_committed_ledger, c.last_committed_partition.checksum AS cp_sum
    FROM checkpoints c LEFT JOIN ds d
      ON d.network = c.network AND d.era_id = c.era_id AND d.version = c.version_label
)
SELECT copier_id, dataset_id, last_committed_ledger,
       CASE WHEN dataset_id IS NULL THEN 'unknown_key'
            WHEN last_committed_ledger = 0 THEN 'empty'
            WHEN NOT EXISTS (SELECT 1 FROM lineage l WHERE l.dataset_id = j.dataset_id
                             AND l.ledger_end = j.last_committed_ledger) THEN 'no_lineage'
            WHEN cp_sum IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lineage l WHERE l.dataset_id = j.dataset_id
                             AND l.ledger_end = j.last_committed_ledger AND l.checksum = j.cp_sum) THEN 'checksum_differs'
            ELSE 'ok' END AS status
FROM j
