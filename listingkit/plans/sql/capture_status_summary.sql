-- Captured pages per site, capture day and status.
SELECT p.site, CAST(p.captured_at AS DATE) AS capture_date, s.status, count(*) AS pages
FROM page_captures p JOIN page_status s ON p.page_id = s.page_id
GROUP BY ALL
