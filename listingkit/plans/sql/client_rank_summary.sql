-- Per job and snapshot: the client's configurations, those it leads on price, is undercut in, or leaves unpriced.
WITH r AS (
    SELECT c.*, f.client_dealer FROM competitor_report c JOIN client_search_fan_out f USING (job_id, snapshot_id)
), per_cfg AS (
    SELECT job_id, snapshot_id, mark_model, complectation, modification, year,
           bool_or(dealer = client_dealer) AS has_client,
           bool_or(dealer = client_dealer AND position_price = 1) AS cheapest,
           bool_or(dealer <> client_dealer AND price_with_discount_difference < 0) AS undercut,
           bool_or(dealer = client_dealer AND price_with_discount IS NULL) AS unpriced
    FROM r GROUP BY ALL
)
SELECT job_id, snapshot_id,
       count(*) FILTER (WHERE has_client) AS client_configs,
       count(*) FILTER (WHERE has_client AND coalesce(cheapest, false)) AS cheapest_configs,
       count(*) FILTER (WHERE has_client AND coalesce(undercut, false)) AS undercut_configs,
       count(*) FILTER (WHERE has_client AND coalesce(unpriced, false)) AS unpriced_configs
FROM per_cfg GROUP BY job_id, snapshot_id
