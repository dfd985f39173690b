-- vintage_grade_matrix: matured default rate per issue year and grade against the vintage rate.
-- uses: fact_loan
WITH m AS (
    SELECT * FROM fact_loan
    WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
), y AS (
    SELECT issue_year, sum(CAST(is_default_strict AS INTEGER)) / count(*) AS vrate FROM m GROUP BY issue_year
), g AS (
    SELECT issue_year, grade, count(*) AS loans, sum(funded_amount) AS exposure,
           CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS defaults,
           sum(CAST(is_default_strict AS INTEGER)) / count(*) AS default_rate,
           sum(funded_amount) FILTER (WHERE is_default_strict) / nullif(sum(funded_amount), 0) AS exposure_default_rate
    FROM m WHERE grade IS NOT NULL GROUP BY issue_year, grade
)
SELECT g.*, 100 * (g.default_rate - y.vrate) AS vs_vintage_pp FROM g JOIN y USING (issue_year)
