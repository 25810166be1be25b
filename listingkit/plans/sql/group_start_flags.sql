-- First row of every configuration block of the competitor report.
SELECT job_id, snapshot_id, row_no,
       row_no = min(row_no) OVER (PARTITION BY job_id, snapshot_id, mark_model, complectation, modification, year)
           AS is_group_start
FROM competitor_report
