-- Typed, ranked listing: one row per distinct stored ad, positions taken
-- before cleaning, region from the snapshot.
WITH rows_once AS (
    SELECT DISTINCT * FROM listing_ads
), positioned AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY seq) AS position_total
    FROM rows_once
), ads AS (
    SELECT *, coalesce(complectation, '') AS trim_text FROM positioned WHERE error IS NULL
)
SELECT a.snapshot_id, a.seq, a.mark_model, a.trim_text AS complectation,
       replace(replace(a.modification, chr(8201), ''), chr(160), ' ') AS modification,
       TRY_CAST(a.year AS INTEGER) AS year,
       a.dealer,
       TRY_CAST(regexp_replace(a.price_with_discount, '[^0-9]', '', 'g') AS BIGINT) AS price_with_discount,
       TRY_CAST(regexp_replace(a.price_no_discount, '[^0-9]', '', 'g') AS BIGINT) AS price_no_discount,
       a.with_nds, a.link, a.condition,
       replace(a.in_stock, chr(160), ' ') AS in_stock,
       a.services, a.tags, a.photos, s.region,
       a.position_total,
       row_number() OVER (PARTITION BY a.snapshot_id, a.mark_model, a.trim_text, a.modification, a.year
                          ORDER BY a.seq) AS position_actual
FROM ads a LEFT JOIN search_snapshots s USING (snapshot_id)
