-- vintage_performance: default metrics per population scope and issue year.
-- uses: fact_loan
WITH scoped AS (
    SELECT 'resolved' AS population_scope, issue_year, funded_amount, is_default_strict FROM fact_loan
        WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL
    UNION ALL
    SELECT 'fully_matured', issue_year, funded_amount, is_default_strict FROM fact_loan
        WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
)
SELECT population_scope, issue_year, count(*) AS loans, sum(funded_amount) AS exposure,
       CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS defaults,
       sum(CAST(is_default_strict AS INTEGER)) / count(*) AS default_rate,
       sum(funded_amount) FILTER (WHERE is_default_strict) / nullif(sum(funded_amount), 0) AS exposure_default_rate
FROM scoped GROUP BY population_scope, issue_year
