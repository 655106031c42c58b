-- Expected predecessor checksum of each lineage write and whether prev_hash holds it.
WITH o AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id ORDER BY created_at, ledger_start, checksum) AS pos
    FROM lineage_writes
), e AS (
    SELECT a.dataset_id, a.ledger_start, a.ledger_end, a.created_at, a.prev_hash,
           (SELECT b.checksum FROM o b WHERE b.dataset_id = a.dataset_id AND b.pos < a.pos
            ORDER BY b.ledger_end DESC, b.pos DESC LIMIT 1) AS expected_prev_hash
    FROM o a
)
SELECT dataset_id, ledger_start, ledger_end, created_at, prev_hash, expected_prev_hash,
       prev_hash IS NOT DISTINCT FROM expected_prev_hash AS matches
FROM e
