-- The comparison file of every scheduled job and date, made from the date's latest snapshot with ads.
WITH jobs AS (
    SELECT *, count(*) OVER (PARTITION BY emails) AS expected FROM report_jobs WHERE mode = 'schedule' AND lower(active) = 'да'
), ads AS (
    SELECT snapshot_id, count(*) AS listing_rows FROM listing_clean GROUP BY snapshot_id
), compared AS (
    SELECT job_id, snapshot_id, count(*) AS comparison_rows FROM competitor_report GROUP BY job_id, snapshot_id
), shown AS (
    SELECT j.*, s.snapshot_id, CAST(s.captured_at AS DATE) AS run_date, a.listing_rows,
           row_number() OVER (PARTITION BY j.job_id, CAST(s.captured_at AS DATE)
                              ORDER BY s.captured_at DESC, s.snapshot_id DESC) AS place
    FROM jobs j
    JOIN search_snapshots s ON s.site = j.site AND s.region = j.region AND s.mark = j.mark AND s.search_url = j.search_url
    JOIN ads a USING (snapshot_id)
)
SELECT run_date, job_id, snapshot_id, 'Сравнение ' || client || ' (' || site || ') ' || strftime(run_date, '%d.%m.%Y') AS file,
       listing_rows, coalesce(comparison_rows, 0) AS comparison_rows, emails,
       emails IS NOT NULL AND count(*) OVER (PARTITION BY run_date, emails) = expected AS ready
FROM shown LEFT JOIN compared USING (job_id, snapshot_id)
WHERE place = 1
