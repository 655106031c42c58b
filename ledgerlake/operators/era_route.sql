-- Era of every index entry: ok, inactive or no_era, plus the era ignoring activity.
WITH idx AS (
    SELECT path,
           NULLIF(regexp_extract(path, '/archives/([^/]+)/', 1), '') AS network,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0),
                                          '^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$', 1), '') AS BIGINT) AS seq,
           regexp_extract(path, '([^/]+)/[^/]*$', 1) AS range_dir
    FROM (SELECT DISTINCT path FROM ledger_files)
), index_entries AS (
    SELECT * FROM idx WHERE seq IS NOT NULL AND seq <= 4294967295
), net AS (
    SELECT network, bool_or(active) AS any_active FROM (SELECT DISTINCT * FROM era_configs) AS era_configs GROUP BY network
), cand AS (
    SELECT i.path, i.network, i.seq, e.era_id, e.version_label, e.ledger_start,
           (e.active OR NOT n.any_active) AS eff
    FROM index_entries i
    JOIN (SELECT DISTINCT * FROM era_configs) e ON e.network = i.network AND e.ledger_start <= i.seq AND (e.ledger_end = 0 OR i.seq <= e.ledger_end)
    JOIN net n ON n.network = i.network
), best AS (
    SELECT path, bool_or(eff) AS has_active,
           arg_min(era_id, (ledger_start, era_id)) AS any_era,
           arg_min(version_label, (ledger_start, era_id)) AS any_ver,
           arg_min(era_id, (ledger_start, era_id)) FILTER (WHERE eff) AS act_era,
           arg_min(version_label, (ledger_start, era_id)) FILTER (WHERE eff) AS act_ver
    FROM cand GROUP BY path
)
SELECT i.path, i.network, i.seq,
       CASE WHEN b.path IS NULL THEN 'no_era' WHEN b.has_active THEN 'ok' ELSE 'inactive' END AS status,
       CASE WHEN b.has_active THEN b.act_era ELSE b.any_era END AS era_id,
       CASE WHEN b.has_active THEN b.act_ver ELSE b.any_ver END AS version_label,
       b.any_era AS any_era_id
FROM index_entries i LEFT JOIN best b ON b.path = i.path
