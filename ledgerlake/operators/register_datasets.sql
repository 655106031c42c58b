-- Get-or-create a dataset entry per era configuration, at now = 2024-07-01T00:00:00Z.
WITH cfg AS (
    SELECT DISTINCT 'ledger' AS domain, 'ledgers_lcm_raw' AS dataset, version_label AS version, era_id, network
    FROM (SELECT DISTINCT * FROM era_configs) AS era_configs
)
SELECT COALESCE(d.dataset_id, sha256('ledger|ledgers_lcm_raw|' || c.version || '|' || c.era_id || '|' || c.network))
           AS dataset_id,
       COALESCE(d.domain, c.domain) AS domain, COALESCE(d.dataset, c.dataset) AS dataset,
       COALESCE(d.version, c.version) AS version, COALESCE(d.era_id, c.era_id) AS era_id,
       COALESCE(d.network, c.network) AS network, d.description,
       CASE WHEN d.dataset_id IS NOT NULL THEN d.created_at ELSE TIMESTAMPTZ '2024-07-01 00:00:00+00' END AS created_at,
       CASE WHEN c.network IS NOT NULL THEN TIMESTAMPTZ '2024-07-01 00:00:00+00' ELSE d.updated_at END AS updated_at
FROM datasets d FULL OUTER JOIN cfg c
  ON d.domain = c.domain AND d.dataset = c.dataset AND d.version = c.version AND d.era_id = c.era_id
 AND d.network = c.network
