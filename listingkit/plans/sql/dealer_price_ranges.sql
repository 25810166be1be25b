-- Price range, stock counts and cheapest link per configuration and dealer.
WITH g AS (
    SELECT snapshot_id, mark_model, complectation, modification, year, dealer,
           min(price_with_discount) AS min_price_with_discount,
           min(price_no_discount) AS min_price_no_discount,
           max(price_no_discount) AS max_price,
           nullif(count(*) FILTER (WHERE in_stock = 'В наличии'), 0) AS stock,
           nullif(count(*) FILTER (WHERE in_stock IN ('В пути', 'На заказ')), 0) AS for_order
    FROM listing_clean GROUP BY ALL
), c AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, mark_model, complectation, modification, year, dealer
                                 ORDER BY price_with_discount NULLS LAST, position_total) AS rn
    FROM listing_clean
)
SELECT g.*, c.link
FROM g JOIN c
  ON c.rn = 1 AND g.snapshot_id = c.snapshot_id AND g.mark_model IS NOT DISTINCT FROM c.mark_model
 AND g.complectation IS NOT DISTINCT FROM c.complectation AND g.modification IS NOT DISTINCT FROM c.modification
 AND g.year IS NOT DISTINCT FROM c.year AND g.dealer IS NOT DISTINCT FROM c.dealer
