-- One lineage record per valid manifest, built from the manifest's own facts.
WITH doc AS (
    SELECT path, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM manifests
), f AS (
    SELECT path, j, list_sort(json_keys(j -> '$.tables')) AS names,
           TRY_CAST(j ->> '$.partition.start' AS BIGINT) AS ledger_start,
           TRY_CAST(j ->> '$.partition.end' AS BIGINT) AS ledger_end,
           j ->> '$.partition.era_id' AS era_id, j ->> '$.partition.version' AS version,
           j ->> '$.partition.network' AS network, j ->> '$.producer.name' AS producer_name,
           j ->> '$.producer.version' AS producer_version, j ->> '$.producer.git_sha' AS git_sha,
           j ->> '$.created_at' AS created_at
    FROM doc
), valid AS (
    SELECT *, CASE WHEN list_contains(names, 'ledgers_lcm_raw') THEN 'ledgers_lcm_raw' ELSE names[1] END AS tname
    FROM f
    WHERE COALESCE(len(names) > 0 AND list_bool_and(list_transform(names, lambda n:
               json_extract_string(j -> '$.tables' -> n, '$.file') IS NOT NULL AND
               json_extract_string(j -> '$.tables' -> n, '$.checksum') IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT) IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.byte_size') AS BIGINT) IS NOT NULL)), false)
      AND ledger_start IS NOT NULL AND ledger_end IS NOT NULL AND era_id IS NOT NULL AND version IS NOT NULL
      AND network IS NOT NULL AND producer_name IS NOT NULL AND producer_version IS NOT NULL
      AND created_at IS NOT NULL
)
SELECT sha256('ledger|' || tname || '|' || version || '|' || era_id || '|' || network) AS dataset_id,
       ledger_start, ledger_end,
       list_sum(list_transform(names, lambda n:
           TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT)))::BIGINT AS row_count,
       list_sum(list_transform(names, lambda n:
           TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.byte_size') AS BIGINT)))::BIGINT AS byte_size,
       json_extract_string(j -> '$.tables' -> tname, '$.checksum') AS checksum,
       regexp_replace(path, '_manifest\.json$', '') || json_extract_string(j -> '$.tables' -> tname, '$.file')
           AS storage_path,
       producer_name || '@' || producer_version AS producer_version, git_sha AS producer_git_sha
FROM valid
