-- reconciliation_checks: the six controls that gate publishing.
-- uses: fact_loan, expected_loss_summary, credit_economics_summary
WITH f AS (
    SELECT CAST(count(*) - count(DISTINCT loan_id) AS DOUBLE) AS grain_gap,
           CAST(count(*) FILTER (WHERE abs(total_payment - (principal_received + interest_received + late_fees_received + recoveries)) > 0.02) AS DOUBLE) AS cash_breaks,
           CAST(sum(CAST(outstanding_principal AS DECIMAL(38, 6))) FILTER (WHERE is_open_book) AS DOUBLE) AS open_ead,
           CAST(sum(CAST(outstanding_principal AS DECIMAL(38, 6))) FILTER (WHERE is_open_book AND grade IS NOT NULL) AS DOUBLE) AS graded_open_ead
    FROM fact_loan
), c AS (
    SELECT 'unique_loan_grain' AS check_name, grain_gap AS actual_value, 0.0 AS expected_value, 0.0 AS tolerance FROM f
    UNION ALL SELECT 'cash_flow_identity', cash_breaks, 0.0, 0.0 FROM f
    UNION ALL SELECT 'open_book_summary_ead', (SELECT sum(outstanding_principal) FROM fact_loan WHERE is_open_book), open_ead, 0.05 FROM f
    UNION ALL SELECT 'expected_loss_population_ead', (SELECT exposure_at_default FROM expected_loss_summary WHERE scenario_key = 'baseline'), graded_open_ead, 0.05 FROM f
    UNION ALL SELECT 'scenario_ead_consistency', (SELECT max(exposure_at_default) - min(exposure_at_default) FROM expected_loss_summary), 0.0, 0.05
    UNION ALL SELECT 'lgd_recovery_identity', (SELECT observed_lgd_proxy + observed_recovery_rate FROM credit_economics_summary), 1.0, 1e-9
)
SELECT check_name, CAST(actual_value AS DOUBLE) AS actual_value, CAST(expected_value AS DOUBLE) AS expected_value,
       CAST(tolerance AS DOUBLE) AS tolerance, abs(actual_value - expected_value) <= tolerance AS passed
FROM c
