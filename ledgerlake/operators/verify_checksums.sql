-- Manifest file facts against the stored data objects, one row per data key, with a status.
-- A torn manifest names no file: the data objects of its folder are reported as bad_manifest,
-- or the folder itself when it holds none.
WITH doc AS (
    SELECT path, regexp_replace(path, '_manifest\.json$', '') AS dir,
           CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM manifests
), f AS (
    SELECT path, dir, j, list_sort(json_keys(j -> '$.tables')) AS names FROM doc
), m AS (
    SELECT *, COALESCE(len(names) > 0 AND list_bool_and(list_transform(names, lambda n:
               json_extract_string(j -> '$.tables' -> n, '$.file') IS NOT NULL AND
               json_extract_string(j -> '$.tables' -> n, '$.checksum') IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT) IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.byte_size') AS BIGINT) IS NOT NULL)), false)
           AND TRY_CAST(j ->> '$.partition.start' AS BIGINT) IS NOT NULL
           AND TRY_CAST(j ->> '$.partition.end' AS BIGINT) IS NOT NULL
           AND j ->> '$.partition.era_id' IS NOT NULL AND j ->> '$.partition.version' IS NOT NULL
           AND j ->> '$.partition.network' IS NOT NULL AND j ->> '$.producer.name' IS NOT NULL
           AND j ->> '$.producer.version' IS NOT NULL AND j ->> '$.created_at' IS NOT NULL AS ok
    FROM f
), man AS (
    SELECT dir || json_extract_string(j -> '$.tables' -> names[1], '$.file') AS data_key,
           json_extract_string(j -> '$.tables' -> names[1], '$.checksum') AS manifest_checksum,
           TRY_CAST(json_extract_string(j -> '$.tables' -> names[1], '$.byte_size') AS BIGINT) AS manifest_bytes
    FROM m WHERE ok
), torn AS (
    SELECT DISTINCT dir FROM m WHERE NOT ok
), data AS (
    SELECT object_key AS data_key, size AS store_bytes, checksum_sha256 AS store_checksum
    FROM store_objects
    WHERE object_key NOT LIKE '%.tmp.%' AND regexp_extract(object_key, '[^/]*$', 0) <> '_manifest.json'
      AND object_key LIKE '%.parquet'
), j AS (
    SELECT COALESCE(man.data_key, data.data_key) AS data_key, man.manifest_checksum, data.store_checksum,
           man.manifest_bytes, data.store_bytes, man.data_key IS NOT NULL AS has_man, data.data_key IS NOT NULL AS has_obj
    FROM man FULL OUTER JOIN data ON man.data_key = data.data_key
)
SELECT data_key, manifest_checksum, store_checksum, manifest_bytes, store_bytes,
       CASE WHEN NOT has_man AND regexp_extract(data_key, '^(.*/)[^/]*$', 1) IN (SELECT dir FROM torn) THEN 'bad_manifest'
            WHEN NOT has_obj THEN 'missing_file'
            WHEN NOT has_man THEN 'no_manifest'
            WHEN manifest_bytes <> store_bytes
                 OR (store_checksum IS NOT NULL AND 'sha256:' || store_checksum <> manifest_checksum) THEN 'mismatch'
            WHEN store_checksum IS NULL THEN 'unverified'
            ELSE 'ok' END AS status
FROM j
UNION ALL
SELECT dir, NULL, NULL, NULL, NULL, 'bad_manifest'
FROM torn t
WHERE NOT EXISTS (SELECT 1 FROM j WHERE NOT j.has_man AND regexp_extract(j.data_key, '^(.*/)[^/]*$', 1) = t.dir)
