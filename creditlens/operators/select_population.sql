-- populations: fact rows tagged with the analysis populations they belong to.
-- uses: fact_loan
SELECT source_row_number, population, loan_id FROM (
    SELECT source_row_number, 'resolved' AS population, loan_id FROM fact_loan
        WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL
    UNION ALL
    SELECT source_row_number, 'fully_matured', loan_id FROM fact_loan
        WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
    UNION ALL
    SELECT source_row_number, 'benchmark', loan_id FROM fact_loan
        WHERE is_model_eligible AND is_contractually_mature AND grade IS NOT NULL AND funded_amount IS NOT NULL
    UNION ALL
    SELECT source_row_number, 'open_book', loan_id FROM fact_loan WHERE is_open_book
    UNION ALL
    SELECT source_row_number, 'scorable', loan_id FROM fact_loan
        WHERE is_open_book AND outstanding_principal > 0 AND grade IS NOT NULL
)
