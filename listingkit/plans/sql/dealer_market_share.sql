-- Dealers' ranked shares of each snapshot's ads.
WITH c AS (SELECT snapshot_id, dealer, count(*) AS ads FROM listing_clean GROUP BY ALL)
SELECT snapshot_id, dealer, ads, ads / sum(ads) OVER (PARTITION BY snapshot_id) AS share,
       row_number() OVER (PARTITION BY snapshot_id ORDER BY ads DESC, dealer NULLS LAST) AS rank
FROM c
