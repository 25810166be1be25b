-- Start links of active detail tasks, in written order.
SELECT job_id, name, CAST(generate_subscripts(parts, 1) AS INTEGER) AS link_no, unnest(parts) AS link
FROM (SELECT job_id, name, string_split(links, ', ') AS parts FROM detail_tasks WHERE lower(active) = 'да')
