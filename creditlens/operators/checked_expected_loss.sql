-- checked_expected_loss: baseline EAD x PD x LGD per open-book loan, invalid inputs labelled.
-- uses: fact_loan, grade_risk_benchmark, valid_scenarios
WITH i AS (
    SELECT f.source_row_number, f.loan_id, f.outstanding_principal AS ead,
           CASE WHEN f.grade IS NULL THEN NULL WHEN f.is_default_strict THEN 1.0
                WHEN b.benchmark_pd IS NULL THEN 1.0
                ELSE least(b.benchmark_pd * (SELECT pd_multiplier FROM valid_scenarios WHERE scenario_key = 'baseline'), 1.0) END AS pd,
           CASE WHEN f.grade IS NULL THEN NULL ELSE b.benchmark_lgd END AS lgd
    FROM fact_loan f LEFT JOIN grade_risk_benchmark b ON b.grade = f.grade
    WHERE f.is_open_book
), r AS (
    SELECT *, CASE WHEN ead IS NULL OR pd IS NULL OR lgd IS NULL THEN 'missing_input'
                   WHEN ead < 0 THEN 'negative_ead'
                   WHEN pd < 0 OR pd > 1 THEN 'pd_out_of_range'
                   WHEN lgd < 0 OR lgd > 1 THEN 'lgd_out_of_range' END AS reason
    FROM i
)
SELECT source_row_number, loan_id, ead, pd, lgd,
       CASE WHEN reason IS NULL THEN ead * pd * lgd END AS expected_loss, reason
FROM r
