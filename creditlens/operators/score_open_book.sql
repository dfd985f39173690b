-- score_open_book: stressed PD, LGD and expected loss per scorable loan and valid scenario.
-- uses: fact_loan, grade_risk_benchmark, valid_scenarios
WITH s AS (
    SELECT v.scenario_key, v.scenario_name, v.pd_multiplier, f.source_row_number, f.loan_id, f.issue_year,
           f.grade, f.loan_status, f.outstanding_principal,
           CASE WHEN f.is_default_strict THEN 1.0
                WHEN b.benchmark_pd IS NULL THEN 1.0
                ELSE least(b.benchmark_pd * v.pd_multiplier, 1.0) END AS scenario_pd,
           b.benchmark_lgd AS scenario_lgd
    FROM fact_loan f JOIN grade_risk_benchmark b ON b.grade = f.grade CROSS JOIN valid_scenarios v
    WHERE f.is_open_book AND f.outstanding_principal > 0 AND f.grade IS NOT NULL
)
SELECT *, outstanding_principal * scenario_pd * scenario_lgd AS expected_loss FROM s
