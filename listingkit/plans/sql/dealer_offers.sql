-- Cheapest whole ad per configuration and dealer, with stock counts and price rank.
WITH counted AS (
    SELECT snapshot_id, mark_model, complectation, modification, year, dealer,
           nullif(count(*) FILTER (WHERE in_stock = 'В наличии'), 0) AS stock,
           nullif(count(*) FILTER (WHERE in_stock IN ('В пути', 'На заказ')), 0) AS for_order
    FROM listing_clean
    GROUP BY ALL
), cheapest AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_id, mark_model, complectation, modification, year, dealer
        ORDER BY price_with_discount NULLS LAST, position_total) AS rn
    FROM listing_clean
)
SELECT c.snapshot_id, c.seq, c.mark_model, c.complectation, c.modification, c.year, c.dealer,
       c.price_with_discount, c.price_no_discount, c.with_nds, c.link, c.condition, c.in_stock,
       c.services, c.tags, c.photos, c.region, c.position_total, c.position_actual,
       CASE WHEN c.year IS NOT NULL THEN k.stock END AS stock,
       CASE WHEN c.year IS NOT NULL THEN k.for_order END AS for_order,
       CASE WHEN c.year IS NOT NULL THEN row_number() OVER (
           PARTITION BY c.snapshot_id, c.mark_model, c.complectation, c.modification, c.year
           ORDER BY c.price_with_discount NULLS LAST, c.position_total) END AS position_price
FROM cheapest c
JOIN counted k
  ON c.snapshot_id = k.snapshot_id AND c.mark_model IS NOT DISTINCT FROM k.mark_model
 AND c.complectation IS NOT DISTINCT FROM k.complectation
 AND c.modification IS NOT DISTINCT FROM k.modification
 AND c.year IS NOT DISTINCT FROM k.year AND c.dealer IS NOT DISTINCT FROM k.dealer
WHERE c.rn = 1
