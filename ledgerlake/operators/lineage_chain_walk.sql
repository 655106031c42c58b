-- Each dataset's lineage hash chain walked back from its latest row, one row per visited row.
WITH RECURSIVE writes AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, ledger_start, ledger_end
                                 ORDER BY created_at DESC, checksum DESC) AS newest
    FROM lineage_writes
), state AS (
    SELECT dataset_id, ledger_start, ledger_end, checksum, prev_hash, created_at FROM writes WHERE newest = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id
                                 ORDER BY ledger_end DESC, created_at DESC, ledger_start DESC) AS rk
    FROM state
), by_sum AS (
    SELECT dataset_id, checksum, min(rk) AS rk FROM ranked GROUP BY dataset_id, checksum
), walk(dataset_id, depth, rk, visited) AS (
    SELECT dataset_id, 1::BIGINT, rk, [rk] FROM ranked WHERE rk = 1
    UNION ALL
    SELECT w.dataset_id, w.depth + 1, nxt.rk, list_append(w.visited, nxt.rk)
    FROM walk w
    JOIN ranked cur ON cur.dataset_id = w.dataset_id AND cur.rk = w.rk
    JOIN by_sum nxt ON nxt.dataset_id = w.dataset_id AND nxt.checksum = cur.prev_hash
    WHERE COALESCE(cur.prev_hash, '') <> '' AND NOT list_contains(w.visited, nxt.rk)
), last AS (
    SELECT dataset_id, max(depth) AS depth FROM walk GROUP BY dataset_id
)
SELECT w.dataset_id, w.depth, r.ledger_start, r.ledger_end, r.checksum,
       CASE WHEN w.depth = l.depth THEN
           CASE WHEN COALESCE(r.prev_hash, '') = '' THEN 'root'
                WHEN NOT EXISTS (SELECT 1 FROM by_sum b WHERE b.dataset_id = r.dataset_id AND b.checksum = r.prev_hash)
                    THEN 'dangling'
                ELSE 'cycle' END
       END AS stop_reason
FROM walk w
JOIN ranked r ON r.dataset_id = w.dataset_id AND r.rk = w.rk
JOIN last l ON l.dataset_id = w.dataset_id
