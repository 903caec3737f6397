-- Each account's label falls to the smallest among its neighbours' until none changes.
-- uses: transfers
WITH RECURSIVE links AS (
  SELECT buyer AS here, seller AS there FROM transfers UNION SELECT seller, buyer FROM transfers
), smallest(account, cluster_id) USING KEY (account) AS (
  SELECT DISTINCT here, here FROM links
  UNION ALL
  SELECT there, min(changed.cluster_id)
  FROM smallest changed
  JOIN links ON here = changed.account
  JOIN recurring.smallest known ON known.account = there
  WHERE changed.cluster_id < known.cluster_id
  GROUP BY there
)
SELECT account, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_accounts,
  cluster_transfers
FROM smallest
JOIN (
  SELECT cluster_id, count(*) AS cluster_transfers
  FROM transfers JOIN smallest ON account = seller
  GROUP BY cluster_id
) USING (cluster_id)
