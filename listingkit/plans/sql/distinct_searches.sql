-- Distinct searches of the active report jobs with their job ids.
SELECT site, region, mark, search_url, list_sort(list(job_id)) AS job_ids
FROM report_jobs WHERE lower(active) = 'да'
GROUP BY ALL
