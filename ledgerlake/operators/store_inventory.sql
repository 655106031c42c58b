-- Kind, dataset key and range bounds of every output-store object.
WITH p AS (
    SELECT *, regexp_matches(object_key, '^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/') AS shaped
    FROM store_objects
)
SELECT object_key,
       CASE WHEN contains(object_key, '.tmp.') THEN 'temporary'
            WHEN regexp_extract(object_key, '[^/]*$', 0) = '_manifest.json' THEN 'manifest'
            WHEN ends_with(object_key, '.parquet') THEN 'data' ELSE 'other' END AS kind,
       CASE WHEN shaped THEN regexp_extract(object_key, '^bronze/([^/]+)/', 1) END AS network,
       CASE WHEN shaped THEN regexp_extract(object_key, '^bronze/[^/]+/([^/]+)/', 1) END AS era_id,
       CASE WHEN shaped THEN regexp_extract(object_key, '^bronze/[^/]+/[^/]+/([^/]+)/', 1) END AS version,
       CASE WHEN shaped THEN regexp_extract(object_key, '^bronze/[^/]+/[^/]+/[^/]+/([^/]+)/', 1) END AS table_name,
       CASE WHEN shaped THEN CAST(regexp_extract(object_key, '/range=([0-9]+)-', 1) AS BIGINT) END AS range_start,
       CASE WHEN shaped THEN CAST(regexp_extract(object_key, '/range=[0-9]+-([0-9]+)/', 1) AS BIGINT) END AS range_end,
       size, modified_at
FROM p
