-- Every active job's comparison with its client, numbered per job and snapshot.
WITH per_job AS (
    SELECT f.job_id, f.client_dealer, o.* FROM client_search_fan_out f JOIN dealer_offers o USING (snapshot_id)
), client AS (
    SELECT * FROM per_job WHERE dealer = client_dealer
), compared AS (
    SELECT o.job_id, o.snapshot_id, o.mark_model, o.complectation, o.modification, o.year, o.dealer,
           o.price_with_discount, o.price_no_discount,
           o.price_with_discount - c.price_with_discount AS price_with_discount_difference,
           o.price_no_discount - c.price_no_discount AS price_no_discount_difference,
           o.position_price, o.position_actual, o.link, o.stock, o.for_order, o.with_nds, o.condition,
           o.services, o.tags, o.photos, o.region
    FROM per_job o
    LEFT JOIN client c
      ON o.job_id = c.job_id AND o.snapshot_id = c.snapshot_id
     AND o.mark_model IS NOT DISTINCT FROM c.mark_model
     AND o.complectation IS NOT DISTINCT FROM c.complectation
     AND o.modification IS NOT DISTINCT FROM c.modification AND o.year IS NOT DISTINCT FROM c.year
)
SELECT *, row_number() OVER (
    PARTITION BY job_id, snapshot_id
    ORDER BY mark_model NULLS LAST, complectation NULLS LAST, modification NULLS LAST, year NULLS LAST,
             price_with_discount NULLS LAST, position_price NULLS LAST, position_actual NULLS LAST,
             dealer NULLS LAST) AS row_no
FROM compared
