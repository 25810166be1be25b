-- Asking-price changes of each ad between its successive snapshots.
WITH p AS (
    SELECT l.link, l.snapshot_id, s.captured_at, min(l.price_with_discount) AS new_price
    FROM listing_clean l LEFT JOIN search_snapshots s USING (snapshot_id)
    WHERE l.link IS NOT NULL AND l.price_with_discount IS NOT NULL
    GROUP BY ALL
), w AS (
    SELECT *, lag(new_price) OVER (PARTITION BY link ORDER BY captured_at NULLS LAST, snapshot_id) AS old_price
    FROM p
)
SELECT link, snapshot_id, captured_at, old_price, new_price, new_price - old_price AS change
FROM w WHERE old_price IS NOT NULL AND old_price <> new_price
