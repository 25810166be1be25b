-- File name stems of every job on the run date 02.03.2026.
SELECT 'comparison' AS kind, job_id, 'Сравнение ' || client || ' (' || site || ') 02.03.2026' AS stem
FROM report_jobs
UNION ALL
SELECT 'details' AS kind, job_id, 'Объявления ' || name || ' 02.03.2026' AS stem
FROM detail_tasks
