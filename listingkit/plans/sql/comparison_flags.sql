-- Client row and cheaper/dearer marks of the competitor report.
SELECT r.job_id, r.snapshot_id, r.row_no,
       coalesce(r.dealer = f.client_dealer, false) AS is_client,
       CASE WHEN r.price_with_discount_difference < 0 THEN 'cheaper'
            WHEN r.price_with_discount_difference > 0 THEN 'dearer' END AS price_with_discount_flag,
       CASE WHEN r.price_no_discount_difference < 0 THEN 'cheaper'
            WHEN r.price_no_discount_difference > 0 THEN 'dearer' END AS price_no_discount_flag
FROM competitor_report r JOIN client_search_fan_out f USING (job_id, snapshot_id)
