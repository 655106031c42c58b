-- Every maximal uncovered interval of [from, to] per dataset, found by listing each sequence.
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
), clipped AS (
    SELECT l.dataset_id, greatest(l.ledger_start, b.from_seq) AS s, least(l.ledger_end, b.to_seq) AS e
    FROM lineage l JOIN bounds b ON b.dataset_id = l.dataset_id
    WHERE greatest(l.ledger_start, b.from_seq) <= least(l.ledger_end, b.to_seq)
), every AS (
    SELECT b.dataset_id, x FROM bounds b, LATERAL (SELECT unnest(range(b.from_seq, b.to_seq + 1)) AS x)
    WHERE b.to_seq IS NOT NULL AND b.from_seq <= b.to_seq
), open_seq AS (
    SELECT v.dataset_id, v.x FROM every v
    WHERE NOT EXISTS (SELECT 1 FROM clipped c WHERE c.dataset_id = v.dataset_id AND v.x BETWEEN c.s AND c.e)
), g AS (
    SELECT dataset_id, x, x - ROW_NUMBER() OVER (PARTITION BY dataset_id ORDER BY x) AS grp FROM open_seq
)
SELECT dataset_id, min(x) AS gap_start, max(x) AS gap_end FROM g GROUP BY dataset_id, grp
