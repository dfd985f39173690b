-- executive_summary: maturity bias of the default rate, resolved against fully matured loans.
-- uses: fact_loan
WITH r AS (
    SELECT count(*) AS loans, sum(funded_amount) AS exposure, CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS defaults,
           sum(funded_amount) FILTER (WHERE is_default_strict) AS dexp
    FROM fact_loan WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL
), m AS (
    SELECT count(*) AS loans, sum(funded_amount) AS exposure, CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS defaults,
           sum(funded_amount) FILTER (WHERE is_default_strict) AS dexp
    FROM fact_loan WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
), rates AS (
    SELECT r.loans AS r_loans, m.loans AS m_loans, r.exposure AS r_exp, m.exposure AS m_exp,
           r.defaults AS r_def, m.defaults AS m_def,
           r.defaults / nullif(r.loans, 0) AS r_rate, m.defaults / nullif(m.loans, 0) AS m_rate,
           r.dexp / nullif(r.exposure, 0) AS r_erate, m.dexp / nullif(m.exposure, 0) AS m_erate
    FROM r, m
)
SELECT r_loans AS resolved_loans, m_loans AS matured_loans, r_exp AS resolved_exposure, m_exp AS matured_exposure,
       r_def AS resolved_defaults, m_def AS matured_defaults, r_rate AS resolved_default_rate, m_rate AS matured_default_rate,
       r_erate AS resolved_exposure_default_rate, m_erate AS matured_exposure_default_rate,
       m_loans / nullif(r_loans, 0) AS matured_population_retention_rate,
       100 * (m_rate - r_rate) AS default_rate_change_pp,
       (m_rate - r_rate) / nullif(r_rate, 0) AS default_rate_relative_change
FROM rates
