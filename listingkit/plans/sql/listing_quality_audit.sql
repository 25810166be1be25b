-- Defect counts per snapshot of stored ad rows.
WITH raw AS (SELECT snapshot_id, count(*) AS rows FROM listing_ads GROUP BY ALL),
d AS (SELECT DISTINCT * FROM listing_ads),
per AS (
    SELECT d.snapshot_id, count(*) AS distinct_rows,
           count(*) FILTER (WHERE d.error IS NOT NULL) AS error_rows,
           count(*) FILTER (WHERE d.error IS NULL
               AND TRY_CAST(regexp_replace(d.price_with_discount, '[^0-9]', '', 'g') AS BIGINT) IS NULL) AS unpriced,
           count(*) FILTER (WHERE d.error IS NULL AND TRY_CAST(d.year AS INTEGER) IS NULL) AS unknown_year,
           count(*) FILTER (WHERE d.error IS NULL AND coalesce(d.complectation, '') = '') AS no_trim,
           count(*) FILTER (WHERE d.error IS NULL AND d.dealer = '') AS unnamed_dealer,
           count(*) FILTER (WHERE d.ingested_at > s.captured_at + INTERVAL 24 HOUR) AS late_rows
    FROM d LEFT JOIN search_snapshots s USING (snapshot_id)
    GROUP BY d.snapshot_id
)
SELECT raw.snapshot_id, raw.rows, per.distinct_rows, per.error_rows, per.unpriced, per.unknown_year,
       per.no_trim, per.unnamed_dealer, per.late_rows
FROM raw JOIN per USING (snapshot_id)
