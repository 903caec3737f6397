-- uses: list_entries
WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY issuer) AS holders
  FROM (
    SELECT DISTINCT issuer, entry.token_owner
    FROM list_entries
    WHERE hour_key = '2024-01-31-00' AND entry.token_owner IS NOT NULL
  )
), related AS (
  SELECT own.issuer, other.issuer AS related_issuer, count(*) AS shared_holders,
    count(*) / (own.holders + other.holders - count(*)) AS similarity
  FROM held AS own
  JOIN held AS other ON own.token_owner = other.token_owner AND own.issuer <> other.issuer
  GROUP BY own.issuer, other.issuer, own.holders, other.holders
)
SELECT issuer,
  row_number() OVER (PARTITION BY issuer ORDER BY similarity DESC, related_issuer)::INT
    AS related_rank,
  related_issuer, shared_holders, similarity
FROM related
QUALIFY related_rank <= 10
