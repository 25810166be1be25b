-- The stored listing history: every cleaned ad with its snapshot's capture date and time.
SELECT l.*, CAST(s.captured_at AS DATE) AS capture_date, s.captured_at
FROM listing_clean l LEFT JOIN search_snapshots s USING (snapshot_id)
