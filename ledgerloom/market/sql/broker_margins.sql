-- uses: trades
SELECT taker AS broker, count(*) AS sales, count(bid - ask) AS priced_sales,
  sum(bid) FILTER (ask IS NOT NULL) AS volume, sum(bid - ask) AS margin
FROM trades
WHERE buy_offer <> '' AND sell_offer <> ''
GROUP BY taker
