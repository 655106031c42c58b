-- Compact digest of every valid audit event: sha256 of start|end|prev|network|era|version| and name:checksum| per table in name order.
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
SELECT path,
       'sha256:' || sha256(ledger_start::VARCHAR || '|' || ledger_end::VARCHAR || '|' || prev_event_hash || '|' ||
                           network || '|' || era_id || '|' || version_label || '|' ||
                           array_to_string(list_transform(names, lambda n: n || ':' ||
                               json_extract_string(j -> '$.tables' -> n, '$.checksum') || '|'), '')) AS compact_hash
FROM events
