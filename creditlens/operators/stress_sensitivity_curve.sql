-- stress_sensitivity_curve: expected loss of the scorable book for PD multipliers 1.0, 1.1, ..., 3.0.
-- uses: fact_loan, grade_risk_benchmark
WITH grid AS (SELECT round(1.0 + 0.1 * i, 10) AS pd_multiplier FROM range(21) t(i)),
s AS (
    SELECT grid.pd_multiplier, f.outstanding_principal AS ead,
           CASE WHEN f.is_default_strict THEN 1.0 WHEN b.benchmark_pd IS NULL THEN 1.0
                ELSE least(b.benchmark_pd * grid.pd_multiplier, 1.0) END AS pd,
           b.benchmark_lgd AS lgd
    FROM fact_loan f JOIN grade_risk_benchmark b ON b.grade = f.grade CROSS JOIN grid
    WHERE f.is_open_book AND f.outstanding_principal > 0 AND f.grade IS NOT NULL
)
SELECT CAST(pd_multiplier AS DOUBLE) AS pd_multiplier, count(*) AS loans, sum(ead) AS exposure_at_default,
       sum(ead * pd * lgd) AS expected_loss, sum(ead * pd * lgd) / nullif(sum(ead), 0) AS expected_loss_rate,
       coalesce(sum(ead) FILTER (WHERE pd = 1.0), 0) / nullif(sum(ead), 0) AS capped_share
FROM s GROUP BY pd_multiplier
