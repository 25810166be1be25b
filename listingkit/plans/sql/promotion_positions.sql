-- Per site, region and set of promotions: ads and their mean place, from 0 at the top to 1 at the bottom.
WITH placed AS (
    SELECT s.site, s.region, l.position_total / max(l.position_total) OVER (PARTITION BY l.snapshot_id) AS place,
           coalesce(array_to_string(list_sort(list_distinct(l.services)), ' | '), '') AS promotions
    FROM listing_clean l JOIN search_snapshots s USING (snapshot_id)
)
SELECT site, region, promotions, count(*) AS ads, avg(place) AS mean_position FROM placed GROUP BY site, region, promotions
