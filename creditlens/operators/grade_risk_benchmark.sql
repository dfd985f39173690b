-- grade_risk_benchmark: smoothed PD and LGD per grade from the benchmark history.
-- uses: fact_loan
WITH hist AS (
    SELECT * FROM fact_loan
    WHERE is_model_eligible AND is_contractually_mature AND grade IS NOT NULL AND funded_amount IS NOT NULL
), overall AS (
    SELECT sum(CAST(is_default_strict AS INTEGER)) / nullif(count(*), 0) AS overall_pd,
           coalesce(sum(net_credit_loss) / nullif(sum(gross_principal_shortfall), 0), 0.60) AS overall_lgd
    FROM hist
), per_grade AS (
    SELECT grade, count(*) AS n, sum(CAST(is_default_strict AS INTEGER)) AS d,
           sum(gross_principal_shortfall) AS s, sum(net_credit_loss) AS l
    FROM hist GROUP BY grade
), grades AS (SELECT DISTINCT grade FROM fact_loan WHERE grade IS NOT NULL)
SELECT g.grade,
       CAST(coalesce(p.n, 0) AS BIGINT) AS reference_loans,
       CAST(coalesce(p.d, 0) AS BIGINT) AS defaults,
       CAST(coalesce(p.s, 0) AS DOUBLE) AS gross_principal_shortfall,
       CAST(coalesce(p.l, 0) AS DOUBLE) AS net_credit_loss,
       (coalesce(p.d, 0) + 100 * o.overall_pd) / (coalesce(p.n, 0) + 100) AS benchmark_pd,
       (coalesce(p.l, 0) + 1000000 * o.overall_lgd) / (coalesce(p.s, 0) + 1000000) AS benchmark_lgd,
       o.overall_pd, CAST(o.overall_lgd AS DOUBLE) AS overall_lgd
FROM grades g LEFT JOIN per_grade p ON p.grade = g.grade CROSS JOIN overall o
