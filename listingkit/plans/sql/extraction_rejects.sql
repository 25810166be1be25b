-- Failed extractions with their position among the snapshot's distinct rows.
WITH rows_once AS (
    SELECT DISTINCT * FROM listing_ads
), positioned AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY seq) AS position_total
    FROM rows_once
)
SELECT snapshot_id, seq, position_total, error FROM positioned WHERE error IS NOT NULL
