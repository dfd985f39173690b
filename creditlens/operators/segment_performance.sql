-- segment_performance: matured default metrics per segment, against the matured portfolio.
-- uses: fact_loan
WITH m AS (
    SELECT * FROM fact_loan
    WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
), p AS (
    SELECT count(*) AS loans, sum(funded_amount) AS exposure, sum(CAST(is_default_strict AS INTEGER)) AS defaults FROM m
), s AS (
    SELECT 'grade' AS segment_type, grade AS segment_value, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'sub_grade', sub_grade, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'purpose', purpose, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'state', state, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'term', CAST(term_months AS VARCHAR), funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'interest_rate_band', interest_rate_band, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'dti_band', dti_band, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'income_band', income_band, funded_amount, is_default_strict FROM m
    UNION ALL SELECT 'loan_amount_band', loan_amount_band, funded_amount, is_default_strict FROM m
), g AS (
    SELECT segment_type, segment_value, count(*) AS loans, sum(funded_amount) AS exposure,
           CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS defaults
    FROM s WHERE segment_value IS NOT NULL GROUP BY segment_type, segment_value
)
SELECT g.segment_type, g.segment_value, g.loans, g.exposure, g.defaults,
       g.defaults / nullif(g.loans, 0) AS default_rate,
       g.exposure / nullif(p.exposure, 0) AS exposure_share,
       g.defaults / nullif(p.defaults, 0) AS default_contribution,
       100 * (g.defaults / nullif(g.loans, 0) - p.defaults / nullif(p.loans, 0)) AS vs_portfolio_pp,
       (g.defaults / nullif(g.loans, 0)) / nullif(p.defaults / nullif(p.loans, 0), 0) AS risk_multiple
FROM g, p
