-- The ads table kept by the stream: one copy of every stored row.
SELECT DISTINCT * FROM listing_ads
