-- Neighbouring sorted name sequences inside a range that differ by other than one.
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
), placed AS (
    SELECT r.network, r.era_id, r.version_label, r.ledger_start, i.seq
    FROM ranges r JOIN index_entries i ON i.network = r.network AND i.seq BETWEEN r.ledger_start AND r.ledger_end
), pairs AS (
    SELECT network, era_id, ledger_start, seq,
           lag(seq) OVER (PARTITION BY network, era_id, version_label, ledger_start ORDER BY seq) AS prev_seq
    FROM placed
)
SELECT network, era_id, ledger_start, prev_seq, seq FROM pairs
WHERE prev_seq IS NOT NULL AND seq - prev_seq <> 1
