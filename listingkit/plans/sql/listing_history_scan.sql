-- Stored ads of Новоречье, make Aster, captured 2026-02-01 to 2026-04-30.
SELECT l.snapshot_id, l.seq, l.mark_model, l.dealer, l.link, l.price_with_discount, l.region, s.captured_at
FROM listing_clean l JOIN search_snapshots s USING (snapshot_id)
WHERE s.region = 'Новоречье'
  AND CAST(s.captured_at AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-04-30'
  AND starts_with(l.mark_model, 'Aster ')
