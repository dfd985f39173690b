-- tail_concentration: share of matured exposure and defaults in grades E, F and G.
-- uses: fact_loan
WITH m AS (
    SELECT * FROM fact_loan
    WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
), a AS (
    SELECT count(*) FILTER (WHERE grade IN ('E', 'F', 'G')) AS tail_loans,
           sum(funded_amount) FILTER (WHERE grade IN ('E', 'F', 'G')) AS tail_exposure,
           CAST(sum(CAST(is_default_strict AS INTEGER)) FILTER (WHERE grade IN ('E', 'F', 'G')) AS BIGINT) AS tail_defaults,
           count(*) AS portfolio_loans, sum(funded_amount) AS portfolio_exposure,
           CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS portfolio_defaults
    FROM m
)
SELECT *, tail_exposure / nullif(portfolio_exposure, 0) AS tail_exposure_share,
       tail_defaults / nullif(portfolio_defaults, 0) AS tail_default_share
FROM a
