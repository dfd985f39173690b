-- delivery_quality: per delivered file, landed rows, repeats and rows failing each parse rule.
-- uses: fact_loan, tape_rows_numbered
SELECT t.source_file, count(*) AS rows, count(*) - count(DISTINCT t.source_line) AS repeated_rows,
       count(*) FILTER (WHERE t.is_junk) AS junk_rows,
       count(*) FILTER (WHERE NOT t.is_junk AND f.issue_date IS NULL) AS bad_issue_date_rows,
       count(*) FILTER (WHERE NOT t.is_junk AND f.funded_amount IS NULL) AS bad_funded_amount_rows,
       count(*) FILTER (WHERE NOT t.is_junk AND f.term_months IS NULL) AS bad_term_rows,
       count(*) FILTER (WHERE abs(f.total_payment - (f.principal_received + f.interest_received + f.late_fees_received + f.recoveries)) > 0.02) AS cash_flow_break_rows,
       min(t.loaded_at) AS first_loaded_at, max(t.loaded_at) AS last_loaded_at
FROM fact_loan f JOIN tape_rows_numbered t USING (source_row_number)
GROUP BY t.source_file
