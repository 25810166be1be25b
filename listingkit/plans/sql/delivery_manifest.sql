-- Recipient lists of active jobs and the comparison files ready on 2026-03-02.
WITH jobs AS (
    SELECT * FROM report_jobs WHERE lower(active) = 'да' AND emails IS NOT NULL
), produced AS (
    SELECT DISTINCT r.job_id FROM competitor_report r JOIN search_snapshots s USING (snapshot_id)
    WHERE CAST(s.captured_at AS DATE) = DATE '2026-03-02'
), per_job AS (
    SELECT j.emails, p.job_id IS NOT NULL AS ok,
           'Сравнение ' || j.client || ' (' || j.site || ') 02.03.2026' AS stem
    FROM jobs j LEFT JOIN produced p USING (job_id)
), agg AS (
    SELECT emails, count(*) AS expected, count(*) FILTER (WHERE ok) AS produced,
           coalesce(list_sort(list(stem) FILTER (WHERE ok)), []) AS files
    FROM per_job GROUP BY emails
)
SELECT emails, expected, produced, files, produced = expected AS ready,
       list_filter(list_transform(string_split(emails, ','), lambda x: trim(x)), lambda x: x <> '') AS addresses,
       CASE WHEN len(files) = 1 THEN files[1] ELSE 'Сравнительные таблицы 02.03.2026' END AS subject
FROM agg
