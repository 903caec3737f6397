-- The readable code of every issued currency.
SELECT currency,
  coalesce(
    CASE WHEN currency SIMILAR TO '([0-9A-Fa-f]{2})+'
      THEN replace(try(decode(unhex(currency))), chr(0), '') END,
    currency
  ) AS code
FROM (SELECT DISTINCT currency FROM nft_offers WHERE currency <> '')
