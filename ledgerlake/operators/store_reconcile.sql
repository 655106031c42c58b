-- Per output range: whether its data file, manifest object, lineage row and audit event exist, with a verdict.
WITH once AS (
    SELECT path, max(body) AS body FROM audit_files GROUP BY path
), doc AS (
    SELECT path, nullif(regexp_extract(path, '(^|/)audit/([^/]+)/', 2), '') AS emitter,
           CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM once
), parsed AS (
    SELECT path, emitter, j, list_sort(json_keys(j -> '$.tables')) AS names,
           j ->> '$.version' AS version, j ->> '$.event_type' AS event_type,
           j ->> '$.event_id' AS event_id, j ->> '$.timestamp' AS ts,
           j ->> '$.partition.network' AS network, j ->> '$.partition.era_id' AS era_id,
           j ->> '$.partition.version_label' AS version_label,
           TRY_CAST(j ->> '$.partition.ledger_start' AS BIGINT) AS ledger_start,
           TRY_CAST(j ->> '$.partition.ledger_end' AS BIGINT) AS ledger_end,
           j ->> '$.producer.name' AS producer_name, j ->> '$.producer.version' AS producer_version,
           j ->> '$.producer.git_sha' AS git_sha,
           j ->> '$.chain.prev_event_hash' AS prev_event_hash, j ->> '$.chain.event_hash' AS event_hash
    FROM doc
), checked AS (
    SELECT *, COALESCE(len(names) > 0 AND list_bool_and(list_transform(names, lambda n:
               json_extract_string(j -> '$.tables' -> n, '$.checksum') IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT) IS NOT NULL)), false)
           AND version IS NOT NULL AND event_type IS NOT NULL AND event_id IS NOT NULL AND ts IS NOT NULL
           AND network IS NOT NULL AND era_id IS NOT NULL AND version_label IS NOT NULL
           AND ledger_start IS NOT NULL AND ledger_end IS NOT NULL
           AND prev_event_hash IS NOT NULL AND event_hash IS NOT NULL AS valid
    FROM parsed
), events AS (
    SELECT * FROM checked WHERE valid
)
, inv AS (
    SELECT CASE WHEN object_key LIKE '%.tmp.%' THEN 'temporary'
                WHEN regexp_extract(object_key, '[^/]*$', 0) = '_manifest.json' THEN 'manifest'
                WHEN object_key LIKE '%.parquet' THEN 'data' ELSE 'other' END AS kind,
           regexp_extract(object_key, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 1) AS network,
           regexp_extract(object_key, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 2) AS era_id,
           regexp_extract(object_key, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 3) AS version,
           TRY_CAST(regexp_extract(object_key, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 5) AS BIGINT) AS ledger_start,
           TRY_CAST(regexp_extract(object_key, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 6) AS BIGINT) AS ledger_end
    FROM store_objects
), shaped AS (
    SELECT * FROM inv WHERE network <> ''
), data_r AS (
    SELECT DISTINCT network, era_id, version, ledger_start, ledger_end FROM shaped WHERE kind = 'data'
), man_r AS (
    SELECT DISTINCT network, era_id, version, ledger_start, ledger_end FROM shaped WHERE kind = 'manifest'
), tmp_r AS (
    SELECT network, era_id, version, ledger_start, ledger_end, count(*) AS n
    FROM shaped WHERE kind = 'temporary' GROUP BY ALL
), doc_r AS (
    SELECT * FROM (
        SELECT regexp_extract(path, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 1) AS network,
               regexp_extract(path, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 2) AS era_id,
               regexp_extract(path, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 3) AS version,
               TRY_CAST(regexp_extract(path, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 5) AS BIGINT) AS ledger_start,
               TRY_CAST(regexp_extract(path, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/', 6) AS BIGINT) AS ledger_end
        FROM manifests) WHERE network <> ''
), lin_r AS (
    SELECT DISTINCT d.network, d.era_id, d.version, l.ledger_start, l.ledger_end
    FROM lineage_writes l JOIN datasets d ON d.dataset_id = l.dataset_id
), aud_r AS (
    SELECT DISTINCT network, era_id, version_label AS version, ledger_start, ledger_end FROM events
), all_r AS (
    SELECT * FROM data_r UNION SELECT * FROM man_r UNION SELECT * FROM doc_r
    UNION SELECT * FROM lin_r UNION SELECT * FROM aud_r
), flags AS (
    SELECT r.*,
           EXISTS (SELECT 1 FROM data_r x WHERE (x.network, x.era_id, x.version, x.ledger_start, x.ledger_end)
                   = (r.network, r.era_id, r.version, r.ledger_start, r.ledger_end)) AS has_data,
           EXISTS (SELECT 1 FROM man_r x WHERE (x.network, x.era_id, x.version, x.ledger_start, x.ledger_end)
                   = (r.network, r.era_id, r.version, r.ledger_start, r.ledger_end)) AS has_manifest,
           EXISTS (SELECT 1 FROM lin_r x WHERE (x.network, x.era_id, x.version, x.ledger_start, x.ledger_end)
                   = (r.network, r.era_id, r.version, r.ledger_start, r.ledger_end)) AS has_lineage,
           EXISTS (SELECT 1 FROM aud_r x WHERE (x.network, x.era_id, x.version, x.ledger_start, x.ledger_end)
                   = (r.network, r.era_id, r.version, r.ledger_start, r.ledger_end)) AS has_audit,
           COALESCE((SELECT x.n FROM tmp_r x WHERE (x.network, x.era_id, x.version, x.ledger_start, x.ledger_end)
                   = (r.network, r.era_id, r.version, r.ledger_start, r.ledger_end)), 0)::BIGINT AS temp_files
    FROM all_r r
)
SELECT network, era_id, version, ledger_start, ledger_end, has_data, has_manifest, has_lineage, has_audit, temp_files,
       CASE WHEN has_data AND has_manifest AND has_lineage AND has_audit THEN 'complete'
            WHEN has_data AND NOT has_manifest AND NOT has_lineage AND NOT has_audit THEN 'data_only'
            WHEN (has_manifest OR has_lineage) AND NOT has_data THEN 'no_data'
            ELSE 'partial' END AS verdict
FROM flags
