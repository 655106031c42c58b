-- Partition manifests parsed into typed rows: one row per manifest, every
-- parsed field NULL and valid false when the body is not a whole manifest.
WITH doc AS (
    SELECT path, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM manifests
), f AS (
    SELECT path, j, list_sort(json_keys(j -> '$.tables')) AS names,
           TRY_CAST(NULLIF(regexp_extract(path, 'range=([0-9]+)-([0-9]+)/', 1), '') AS BIGINT) AS path_start,
           TRY_CAST(NULLIF(regexp_extract(path, 'range=([0-9]+)-([0-9]+)/', 2), '') AS BIGINT) AS path_end,
           TRY_CAST(j ->> '$.partition.start' AS BIGINT) AS ledger_start,
           TRY_CAST(j ->> '$.partition.end' AS BIGINT) AS ledger_end,
           j ->> '$.partition.era_id' AS era_id, j ->> '$.partition.version' AS version,
           j ->> '$.partition.network' AS network, j ->> '$.producer.name' AS producer_name,
           j ->> '$.producer.version' AS producer_version, j ->> '$.producer.git_sha' AS git_sha,
           j ->> '$.created_at' AS created_at
    FROM doc
), t AS (
    SELECT f.*, names[1] AS table_name,
           json_extract_string(j -> '$.tables' -> names[1], '$.file') AS file,
           json_extract_string(j -> '$.tables' -> names[1], '$.checksum') AS checksum,
           TRY_CAST(json_extract_string(j -> '$.tables' -> names[1], '$.row_count') AS BIGINT) AS row_count,
           TRY_CAST(json_extract_string(j -> '$.tables' -> names[1], '$.byte_size') AS BIGINT) AS byte_size,
           COALESCE(len(names) > 0 AND list_bool_and(list_transform(names, lambda n:
               json_extract_string(j -> '$.tables' -> n, '$.file') IS NOT NULL AND
               json_extract_string(j -> '$.tables' -> n, '$.checksum') IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT) IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.byte_size') AS BIGINT) IS NOT NULL)), false)
           AND ledger_start IS NOT NULL AND ledger_end IS NOT NULL AND era_id IS NOT NULL
           AND version IS NOT NULL AND network IS NOT NULL AND producer_name IS NOT NULL
           AND producer_version IS NOT NULL AND created_at IS NOT NULL AS ok
    FROM f
)
SELECT path, path_start, path_end, ok AS valid,
       CASE WHEN ok THEN network END AS network, CASE WHEN ok THEN era_id END AS era_id,
       CASE WHEN ok THEN version END AS version, CASE WHEN ok THEN ledger_start END AS ledger_start,
       CASE WHEN ok THEN ledger_end END AS ledger_end, CASE WHEN ok THEN table_name END AS table_name,
       CASE WHEN ok THEN file END AS file, CASE WHEN ok THEN checksum END AS checksum,
       CASE WHEN ok THEN row_count END AS row_count, CASE WHEN ok THEN byte_size END AS byte_size,
       CASE WHEN ok THEN producer_name END AS producer_name,
       CASE WHEN ok THEN producer_version END AS producer_version,
       CASE WHEN ok THEN git_sha END AS git_sha, CASE WHEN ok THEN created_at END AS created_at
FROM t
