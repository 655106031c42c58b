-- Keys configured, registered or with lineage, and where each is present.
WITH cfg AS (
    SELECT DISTINCT network, era_id, version_label AS version FROM (SELECT DISTINCT * FROM era_configs) AS era_configs
), reg AS (
    SELECT network, era_id, version, dataset_id FROM datasets
), ids AS (
    SELECT DISTINCT dataset_id FROM lineage_writes
), known AS (
    SELECT COALESCE(c.network, r.network) AS network, COALESCE(c.era_id, r.era_id) AS era_id,
           COALESCE(c.version, r.version) AS version, r.dataset_id,
           c.network IS NOT NULL AS configured, r.dataset_id IS NOT NULL AS registered
    FROM cfg c FULL OUTER JOIN reg r ON c.network = r.network AND c.era_id = r.era_id AND c.version = r.version
)
SELECT network, era_id, version, dataset_id, configured, registered,
       dataset_id IS NOT NULL AND dataset_id IN (SELECT dataset_id FROM ids) AS has_lineage
FROM known
UNION ALL
SELECT NULL, NULL, NULL, dataset_id, false, false, true FROM ids
WHERE dataset_id NOT IN (SELECT dataset_id FROM datasets)
