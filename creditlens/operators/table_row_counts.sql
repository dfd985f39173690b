-- table_row_counts: rows of the fact table and of the eleven marts.
-- uses: fact_loan, data_quality_summary, executive_summary, vintage_performance, segment_performance, credit_economics_summary, expected_loss_scenarios, expected_loss_summary, reconciliation_checks
SELECT 'fact_loan' AS table_name, count(*) AS row_count FROM fact_loan
UNION ALL SELECT 'mart_data_quality_summary', count(*) FROM data_quality_summary
UNION ALL SELECT 'mart_executive_summary', count(*) FROM executive_summary
UNION ALL SELECT 'mart_vintage_performance', count(*) FROM vintage_performance
UNION ALL SELECT 'mart_segment_performance', count(*) FROM segment_performance
UNION ALL SELECT 'mart_credit_economics_summary', count(*) FROM credit_economics_summary
UNION ALL SELECT 'mart_segment_economics', count(DISTINCT grade) + count(DISTINCT term_months) + count(DISTINCT purpose)
    FROM fact_loan WHERE is_model_eligible AND is_contractually_mature AND funded_amount IS NOT NULL
UNION ALL SELECT 'mart_open_book_summary', 1
UNION ALL SELECT 'mart_open_book_segments', count(DISTINCT grade) + count(DISTINCT loan_status) + count(DISTINCT term_months)
    + count(DISTINCT purpose) + count(DISTINCT state) FROM fact_loan WHERE is_open_book
UNION ALL SELECT 'mart_expected_loss_scenarios', count(*) FROM expected_loss_scenarios
UNION ALL SELECT 'mart_expected_loss_summary', count(*) FROM expected_loss_summary
UNION ALL SELECT 'mart_reconciliation_checks', count(*) FROM reconciliation_checks
