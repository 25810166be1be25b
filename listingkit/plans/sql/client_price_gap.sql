-- Offers against the client's offer of the same configuration.
WITH client AS (
    SELECT * FROM dealer_offers WHERE dealer = 'Гранд Моторс Восток'
)
SELECT o.snapshot_id, o.mark_model, o.complectation, o.modification, o.year, o.dealer,
       o.price_with_discount, o.price_no_discount,
       o.price_with_discount - c.price_with_discount AS price_with_discount_difference,
       o.price_no_discount - c.price_no_discount AS price_no_discount_difference,
       o.position_price, o.position_actual, o.link, o.stock, o.for_order, o.with_nds, o.condition,
       o.services, o.tags, o.photos, o.region
FROM dealer_offers o
LEFT JOIN client c
  ON o.snapshot_id = c.snapshot_id AND o.mark_model IS NOT DISTINCT FROM c.mark_model
 AND o.complectation IS NOT DISTINCT FROM c.complectation
 AND o.modification IS NOT DISTINCT FROM c.modification AND o.year IS NOT DISTINCT FROM c.year
