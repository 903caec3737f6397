-- uses: transfers
WITH RECURSIVE edges AS (
  SELECT buyer, seller FROM transfers WHERE buyer <> seller
), accounts AS (
  SELECT account, count(*) FILTER (account = buyer) AS bought,
    count(*) FILTER (account = seller) AS sold, count(*) OVER () AS n
  FROM (SELECT *, unnest([buyer, seller]) AS account FROM edges)
  GROUP BY account
), scores AS (
  SELECT 0 AS step, account, 1 / n AS score, bought, sold FROM accounts
  UNION ALL
  SELECT step + 1, account,
    0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(s.bought = 0, score, 0)) OVER () / n),
    s.bought, s.sold
  FROM scores s
  JOIN accounts USING (account)
  LEFT JOIN (
    SELECT seller AS account, sum(score / bought) AS inflow
    FROM edges JOIN scores ON scores.account = buyer
    GROUP BY seller
  ) USING (account)
  WHERE step < 20
)
SELECT account, score, bought, sold FROM scores WHERE step = 20
