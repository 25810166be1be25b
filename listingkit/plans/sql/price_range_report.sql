-- Dealer price ranges where the job's client also sells, against the client's range.
WITH rows AS (
    SELECT f.job_id, f.client_dealer, r.*
    FROM client_search_fan_out f JOIN dealer_price_ranges r USING (snapshot_id)
    WHERE r.dealer IS DISTINCT FROM 'Рынок'
), client AS (
    SELECT * FROM rows WHERE dealer = client_dealer
), kept AS (
    SELECT r.job_id, r.snapshot_id, r.mark_model, r.complectation, r.modification, r.year, r.dealer,
           r.min_price_with_discount, r.min_price_no_discount, r.max_price, r.stock, r.for_order, r.link,
           r.min_price_with_discount - c.min_price_with_discount AS min_price_with_discount_difference,
           r.min_price_no_discount - c.min_price_no_discount AS min_price_no_discount_difference,
           r.max_price - c.max_price AS max_price_difference
    FROM rows r JOIN client c
      ON r.job_id = c.job_id AND r.snapshot_id = c.snapshot_id AND r.mark_model IS NOT DISTINCT FROM c.mark_model
     AND r.complectation IS NOT DISTINCT FROM c.complectation AND r.modification IS NOT DISTINCT FROM c.modification
     AND r.year IS NOT DISTINCT FROM c.year
    WHERE r.max_price IS NOT NULL
)
SELECT *, row_number() OVER (
    PARTITION BY job_id, snapshot_id
    ORDER BY mark_model NULLS LAST, complectation NULLS LAST, modification NULLS LAST, year NULLS LAST,
             min_price_with_discount NULLS LAST, dealer NULLS LAST) AS row_no
FROM kept
