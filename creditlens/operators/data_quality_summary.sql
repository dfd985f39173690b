-- data_quality_summary: eight audit counts over all fact rows.
-- uses: fact_loan
WITH c AS (
    SELECT
        count(*) AS raw_rows,
        count(issue_date) AS valid_issue_date_rows,
        count(funded_amount) AS valid_funded_amount_rows,
        count(*) FILTER (WHERE abs(total_payment - (principal_received + interest_received + late_fees_received + recoveries)) <= 0.02) AS cash_flow_reconciled_rows,
        count(*) FILTER (WHERE is_model_eligible) AS resolved_eligible_rows,
        count(*) FILTER (WHERE is_model_eligible AND is_contractually_mature) AS fully_matured_eligible_rows,
        count(*) FILTER (WHERE is_open_book) AS open_book_rows,
        count(*) FILTER (WHERE is_delinquent) AS delinquent_rows
    FROM fact_loan
)
SELECT 'raw_rows' AS metric, CAST(raw_rows AS DOUBLE) AS value FROM c
UNION ALL SELECT 'valid_issue_date_rows', CAST(valid_issue_date_rows AS DOUBLE) FROM c
UNION ALL SELECT 'valid_funded_amount_rows', CAST(valid_funded_amount_rows AS DOUBLE) FROM c
UNION ALL SELECT 'cash_flow_reconciled_rows', CAST(cash_flow_reconciled_rows AS DOUBLE) FROM c
UNION ALL SELECT 'resolved_eligible_rows', CAST(resolved_eligible_rows AS DOUBLE) FROM c
UNION ALL SELECT 'fully_matured_eligible_rows', CAST(fully_matured_eligible_rows AS DOUBLE) FROM c
UNION ALL SELECT 'open_book_rows', CAST(open_book_rows AS DOUBLE) FROM c
UNION ALL SELECT 'delinquent_rows', CAST(delinquent_rows AS DOUBLE) FROM c
