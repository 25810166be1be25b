-- Per job, the configurations of its search that its client never offered.
WITH shown AS (
    SELECT f.job_id, f.client_dealer, s.captured_at, l.*
    FROM client_search_fan_out f JOIN search_snapshots s USING (snapshot_id) JOIN listing_clean l USING (snapshot_id)
), latest AS (
    SELECT job_id, max(s.captured_at) AS latest FROM client_search_fan_out f JOIN search_snapshots s USING (snapshot_id) GROUP BY job_id
), seen AS (
    SELECT job_id, link, max(captured_at) AS last_shown FROM shown GROUP BY job_id, link
)
SELECT job_id, mark_model, complectation, modification, year,
       count(DISTINCT dealer) FILTER (WHERE dealer <> '') AS dealers,
       count(DISTINCT link) AS ads,
       count(DISTINCT link) FILTER (WHERE last_shown < latest) AS gone_ads,
       min(price_with_discount) AS lowest_price
FROM shown JOIN latest USING (job_id) LEFT JOIN seen USING (job_id, link)
GROUP BY job_id, mark_model, complectation, modification, year
HAVING count(*) FILTER (WHERE dealer = client_dealer) = 0
