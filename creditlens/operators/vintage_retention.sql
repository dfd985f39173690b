-- vintage_retention: how much of each resolved vintage survives the maturity filter.
-- uses: fact_loan
WITH r AS (SELECT * FROM fact_loan WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL)
SELECT issue_year, count(*) AS resolved_loans, count(*) FILTER (WHERE is_contractually_mature) AS matured_loans,
       sum(funded_amount) AS resolved_exposure, sum(funded_amount) FILTER (WHERE is_contractually_mature) AS matured_exposure,
       count(*) FILTER (WHERE is_contractually_mature) / nullif(count(*), 0) AS retention_rate,
       sum(funded_amount) FILTER (WHERE is_contractually_mature) / nullif(sum(funded_amount), 0) AS exposure_retention_rate
FROM r GROUP BY issue_year
