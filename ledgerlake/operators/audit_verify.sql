-- Audit problems: wrong stored digests, links not pointing at the predecessor, bad chain starts, unparsable files.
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
, texts AS (
    SELECT *, replace(replace(replace(
        '{"version":' || to_json(version) || ',"event_type":' || to_json(event_type) ||
        ',"event_id":' || to_json(event_id) || ',"timestamp":' || to_json(ts) ||
        ',"partition":{"network":' || to_json(network) || ',"era_id":' || to_json(era_id) ||
        ',"version_label":' || to_json(version_label) || ',"ledger_start":' || ledger_start::VARCHAR ||
        ',"ledger_end":' || ledger_end::VARCHAR || '},"tables":{' ||
        array_to_string(list_transform(names, lambda n: to_json(n) || ':{"checksum":' ||
            to_json(COALESCE(json_extract_string(j -> '$.tables' -> n, '$.checksum'), '')) || ',"row_count":' ||
            COALESCE(TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.row_count') AS BIGINT), 0)::VARCHAR ||
            ',"storage_path":' ||
            to_json(COALESCE(json_extract_string(j -> '$.tables' -> n, '$.storage_path'), '')) ||
            ',"byte_size":' ||
            COALESCE(TRY_CAST(json_extract_string(j -> '$.tables' -> n, '$.byte_size') AS BIGINT), 0)::VARCHAR ||
            '}'), ',') ||
        '},"producer":{"name":' || to_json(COALESCE(producer_name, '')) ||
        ',"version":' || to_json(COALESCE(producer_version, '')) ||
        ',"git_sha":' || to_json(COALESCE(git_sha, '')) || '},"chain":{"prev_event_hash":' ||
        to_json(prev_event_hash) || ',"event_hash":""}}',
        '<', '\u003c'), '>', '\u003e'), '&', '\u0026') AS hashed_text
    FROM events
)
, ordered AS (
    SELECT *, 'sha256:' || sha256(hashed_text) AS computed,
           lag(event_hash) OVER (PARTITION BY emitter, network, era_id, version_label ORDER BY ledger_start, path) AS pred,
           row_number() OVER (PARTITION BY emitter, network, era_id, version_label ORDER BY ledger_start, path) AS pos
    FROM texts
)
SELECT path, emitter, network, era_id, ledger_start, 'hash_mismatch' AS problem FROM ordered WHERE event_hash <> computed
UNION ALL
SELECT path, emitter, network, era_id, ledger_start, 'broken_link' FROM ordered WHERE pos > 1 AND prev_event_hash <> pred
UNION ALL
SELECT path, emitter, network, era_id, ledger_start, 'bad_start' FROM ordered WHERE pos = 1 AND prev_event_hash <> ''
UNION ALL
SELECT path, emitter, NULL, NULL, NULL, 'unparsable' FROM checked WHERE NOT valid
