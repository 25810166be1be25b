-- Discounting per snapshot and dealer over ads with 0 < discounted price <= list price.
SELECT snapshot_id, dealer, count(*) AS priced_ads,
       count(*) FILTER (WHERE price_no_discount - price_with_discount > 0) AS discounted_ads,
       avg((price_no_discount - price_with_discount) * 100.0 / price_no_discount) AS avg_discount_pct,
       max(price_no_discount - price_with_discount) AS max_discount
FROM listing_clean
WHERE price_with_discount > 0 AND price_with_discount <= price_no_discount
GROUP BY ALL
