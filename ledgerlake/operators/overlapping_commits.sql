-- Stretches of ledgers held by the same number of committed ranges, two or more, found by listing each ledger.
WITH ranges AS (
    SELECT DISTINCT dataset_id, ledger_start, ledger_end FROM lineage_writes WHERE ledger_start <= ledger_end
), held AS (
    SELECT dataset_id, x, count(*) AS commits
    FROM (SELECT dataset_id, unnest(range(ledger_start, ledger_end + 1)) AS x FROM ranges)
    GROUP BY dataset_id, x HAVING count(*) > 1
), islands AS (
    SELECT *, x - ROW_NUMBER() OVER (PARTITION BY dataset_id, commits ORDER BY x) AS island FROM held
)
SELECT dataset_id, min(x) AS ledger_start, max(x) AS ledger_end, commits
FROM islands GROUP BY dataset_id, commits, island
