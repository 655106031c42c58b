-- Audit event files parsed into typed rows: one row per distinct path, the
-- event fields NULL and valid false when the body is not an event document.
WITH once AS (
    SELECT path, max(body) AS body FROM audit_files GROUP BY path
), doc AS (
    SELECT path, nullif(regexp_extract(path, '(^|/)audit/([^/]+)/', 2), '') AS emitter,
           CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM once
), f AS (
    SELECT path, emitter, j,
           list_sort(json_keys(j -> '$.tables')) AS names,
           j ->> '$.version' AS version, j ->> '$.event_type' AS event_type,
           j ->> '$.event_id' AS event_id, j ->> '$.timestamp' AS ts,
           j ->> '$.partition.network' AS network, j ->> '$.partition.era_id' AS era_id,
           j ->> '$.partition.version_label' AS version_label,
           TRY_CAST(j ->> '$.partition.ledger_start' AS BIGINT) AS ledger_start,
           TRY_CAST(j ->> '$.partition.ledger_end' AS BIGINT) AS ledger_end,
           j ->> '$.chain.prev_event_hash' AS prev_event_hash, j ->> '$.chain.event_hash' AS event_hash
    FROM doc
), t AS (
    SELECT f.*,
           names[1] AS table_name,
           json_extract_string(j -> '$.tables' -> names[1], '$.checksum') AS checksum,
           TRY_CAST(json_extract_string(j -> '$.tables' -> names[1], '$.row_count') AS BIGINT) AS row_count,
           COALESCE(len(names) > 0 AND list_bool_and(list_transform(names, lambda n:
               json_extract_string(j -> '$.tables' -> n, '$.checksum') IS NOT NULL AND
               TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT) IS NOT NULL)), false)
           AND version IS NOT NULL AND event_type IS NOT NULL AND event_id IS NOT NULL AND ts IS NOT NULL
           AND network IS NOT NULL AND era_id IS NOT NULL AND version_label IS NOT NULL
           AND ledger_start IS NOT NULL AND ledger_end IS NOT NULL
           AND prev_event_hash IS NOT NULL AND event_hash IS NOT NULL AS ok
    FROM f
)
SELECT path, emitter,
       CASE WHEN ok THEN event_id END AS event_id, CASE WHEN ok THEN ts END AS "timestamp",
       CASE WHEN ok THEN network END AS network, CASE WHEN ok THEN era_id END AS era_id,
       CASE WHEN ok THEN version_label END AS version_label,
       CASE WHEN ok THEN ledger_start END AS ledger_start, CASE WHEN ok THEN ledger_end END AS ledger_end,
       CASE WHEN ok THEN table_name END AS table_name, CASE WHEN ok THEN checksum END AS checksum,
       CASE WHEN ok THEN row_count END AS row_count,
       CASE WHEN ok THEN prev_event_hash END AS prev_event_hash,
       CASE WHEN ok THEN event_hash END AS event_hash, ok AS valid
FROM t
