-- duplicate_loan_report: loan ids held by two or more fact rows.
-- uses: tape_rows_numbered
SELECT loan_id, count(*) AS rows, count(DISTINCT fields) AS distinct_rows, count(DISTINCT source_file) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       coalesce(list_sort(list_distinct(list(trim(loan_status)) FILTER (WHERE loan_status IS NOT NULL))), CAST([] AS VARCHAR[])) AS statuses
FROM tape_rows_numbered GROUP BY loan_id HAVING count(*) >= 2
