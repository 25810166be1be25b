-- Printed-sheet blanking of repeated models and configurations in the range report.
SELECT job_id, snapshot_id, row_no,
       CASE WHEN row_no = min(row_no) OVER (PARTITION BY job_id, snapshot_id, mark_model) THEN mark_model END
           AS shown_mark_model,
       CASE WHEN row_no = min(row_no) OVER w THEN complectation END AS shown_complectation,
       CASE WHEN row_no = min(row_no) OVER w THEN modification END AS shown_modification,
       CASE WHEN row_no = min(row_no) OVER w THEN year END AS shown_year
FROM price_range_report
WINDOW w AS (PARTITION BY job_id, snapshot_id, mark_model, complectation, modification, year)
