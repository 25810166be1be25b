-- Per job, the dealers priced in configurations that its client prices too, the most frequent first.
WITH met AS (
    SELECT r.job_id, r.dealer, r.price_with_discount AS price, mine.price_with_discount AS own
    FROM competitor_report r
    JOIN client_search_fan_out f USING (job_id, snapshot_id)
    JOIN competitor_report mine
      ON mine.job_id = r.job_id AND mine.snapshot_id = r.snapshot_id AND mine.dealer = f.client_dealer
     AND mine.mark_model IS NOT DISTINCT FROM r.mark_model AND mine.complectation IS NOT DISTINCT FROM r.complectation
     AND mine.modification IS NOT DISTINCT FROM r.modification AND mine.year IS NOT DISTINCT FROM r.year
    WHERE r.dealer <> f.client_dealer AND r.dealer <> '' AND r.price_with_discount IS NOT NULL AND mine.price_with_discount > 0
), rivals AS (
    SELECT job_id, dealer, count(*) AS meetings, count(*) FILTER (WHERE price < own) AS cheaper,
           avg(100.0::DOUBLE * (price - own) / own) AS mean_gap_percent
    FROM met GROUP BY job_id, dealer
)
SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY meetings DESC, cheaper DESC, dealer) AS rank FROM rivals
