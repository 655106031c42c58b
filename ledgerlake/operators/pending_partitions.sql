-- Whether each range must be skipped: in_catalog, in_storage or pending (overwrite off).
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
), spans AS (
    SELECT e.network, e.era_id, e.version_label, e.ledger_start AS span_start,
           CASE WHEN e.ledger_end = 0 OR e.ledger_end > t.max_seq THEN t.max_seq ELSE e.ledger_end END AS span_end,
           e.partition_size AS size
    FROM (SELECT DISTINCT * FROM era_configs) e JOIN top t ON e.network = t.network
    WHERE e.active
), spans_ok AS (
    SELECT * FROM spans WHERE span_start <= span_end
), ranges AS (
    SELECT network, era_id, version_label, k AS range_index,
           span_start + k * size AS ledger_start,
           least(span_start + (k + 1) * size - 1, span_end) AS ledger_end
    FROM spans_ok, LATERAL (SELECT unnest(range(0, (span_end - span_start) // size + 1)) AS k)
), keyed AS (
    SELECT r.*, sha256('ledger|ledgers_lcm_raw|' || version_label || '|' || era_id || '|' || network) AS dataset_id,
           'bronze/' || network || '/' || era_id || '/' || version_label || '/ledgers_lcm_raw/range=' ||
           ledger_start || '-' || ledger_end || '/_manifest.json' AS mkey
    FROM ranges r
)
SELECT k.network, k.era_id, k.version_label, k.ledger_start, k.ledger_end,
       CASE WHEN EXISTS (SELECT 1 FROM lineage_writes l WHERE l.dataset_id = k.dataset_id
                         AND l.ledger_start = k.ledger_start AND l.ledger_end = k.ledger_end) THEN 'in_catalog'
            WHEN EXISTS (SELECT 1 FROM store_objects o WHERE o.object_key = k.mkey) THEN 'in_storage'
            ELSE 'pending' END AS reason
FROM keyed k
