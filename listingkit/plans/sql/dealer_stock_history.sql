-- Distinct ads and in-stock ads per region, dealer and capture day.
SELECT l.region, l.dealer, CAST(s.captured_at AS DATE) AS capture_date,
       count(DISTINCT l.link) AS ads,
       count(DISTINCT l.link) FILTER (WHERE l.in_stock = 'В наличии') AS in_stock_ads
FROM listing_clean l LEFT JOIN search_snapshots s USING (snapshot_id)
WHERE l.link IS NOT NULL
GROUP BY ALL
