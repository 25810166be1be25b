-- Active jobs paired with every snapshot of their exact search.
SELECT j.job_id, s.snapshot_id, j.client_dealer, s.captured_at
FROM report_jobs j
JOIN search_snapshots s
  ON s.site = j.site AND s.region = j.region AND s.mark = j.mark AND s.search_url = j.search_url
WHERE lower(j.active) = 'да'
