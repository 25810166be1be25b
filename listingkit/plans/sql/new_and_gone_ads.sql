-- Links new, gone and kept between consecutive snapshots of a search.
WITH seqd AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY site, region, mark, search_url
                                              ORDER BY captured_at, snapshot_id) AS previous_snapshot_id
    FROM search_snapshots
), links AS (
    SELECT DISTINCT snapshot_id, link FROM listing_ads WHERE error IS NULL AND link IS NOT NULL
)
SELECT q.snapshot_id, q.previous_snapshot_id,
       (SELECT count(*) FROM links a WHERE a.snapshot_id = q.snapshot_id
          AND a.link NOT IN (SELECT link FROM links b WHERE b.snapshot_id = q.previous_snapshot_id)) AS new_links,
       (SELECT count(*) FROM links a WHERE a.snapshot_id = q.previous_snapshot_id
          AND a.link NOT IN (SELECT link FROM links b WHERE b.snapshot_id = q.snapshot_id)) AS gone_links,
       (SELECT count(*) FROM links a WHERE a.snapshot_id = q.snapshot_id
          AND a.link IN (SELECT link FROM links b WHERE b.snapshot_id = q.previous_snapshot_id)) AS kept_links
FROM seqd q WHERE q.previous_snapshot_id IS NOT NULL
