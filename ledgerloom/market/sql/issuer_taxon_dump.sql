-- uses: list_entries, tracked
SELECT issuer, list_sort(list_distinct(list(entry.taxon))) AS taxons
FROM tracked
LEFT JOIN (FROM list_entries WHERE hour_key = '2024-01-31-00') USING (issuer)
GROUP BY issuer
