-- benchmark_pd_backtest: benchmark PD against observed defaults per issue year, in sample.
-- uses: fact_loan, grade_risk_benchmark
WITH h AS (
    SELECT f.issue_year, b.benchmark_pd AS p, CASE WHEN f.is_default_strict THEN 1 ELSE 0 END AS y
    FROM fact_loan f JOIN grade_risk_benchmark b ON b.grade = f.grade
    WHERE f.is_model_eligible AND f.is_contractually_mature AND f.grade IS NOT NULL AND f.funded_amount IS NOT NULL
)
SELECT issue_year, count(*) AS loans, CAST(sum(y) AS BIGINT) AS defaults, sum(y) / count(*) AS observed_rate,
       avg(p) AS mean_benchmark_pd, avg(p) - sum(y) / count(*) AS calibration_gap, avg((p - y) * (p - y)) AS brier
FROM h GROUP BY issue_year
