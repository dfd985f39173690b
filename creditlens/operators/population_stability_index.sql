-- population_stability_index: year-over-year PSI of each categorical origination feature.
-- uses: fact_loan
WITH s AS (
    SELECT 'grade' AS feature, issue_year, grade AS category FROM fact_loan WHERE issue_year IS NOT NULL
    UNION ALL SELECT 'term', issue_year, CAST(term_months AS VARCHAR) FROM fact_loan WHERE issue_year IS NOT NULL
    UNION ALL SELECT 'purpose', issue_year, purpose FROM fact_loan WHERE issue_year IS NOT NULL
    UNION ALL SELECT 'interest_rate_band', issue_year, interest_rate_band FROM fact_loan WHERE issue_year IS NOT NULL
    UNION ALL SELECT 'dti_band', issue_year, dti_band FROM fact_loan WHERE issue_year IS NOT NULL
    UNION ALL SELECT 'income_band', issue_year, income_band FROM fact_loan WHERE issue_year IS NOT NULL
    UNION ALL SELECT 'loan_amount_band', issue_year, loan_amount_band FROM fact_loan WHERE issue_year IS NOT NULL
), c AS (
    SELECT feature, issue_year, category, count(*) AS n FROM s GROUP BY ALL
), sh AS (
    SELECT feature, issue_year, category, n / sum(n) OVER (PARTITION BY feature, issue_year) AS share FROM c
), pairs AS (
    SELECT DISTINCT a.feature, a.issue_year FROM sh a JOIN sh b ON a.feature = b.feature AND b.issue_year = a.issue_year - 1
), cats AS (
    SELECT p.feature, p.issue_year, x.category FROM pairs p JOIN sh x ON x.feature = p.feature AND x.issue_year IN (p.issue_year, p.issue_year - 1)
    GROUP BY ALL
), j AS (
    SELECT k.feature, k.issue_year,
           greatest(coalesce(a.share, 0), 0.0001) AS a, greatest(coalesce(e.share, 0), 0.0001) AS e
    FROM (SELECT DISTINCT * FROM cats) k
    LEFT JOIN sh a ON a.feature = k.feature AND a.issue_year = k.issue_year AND a.category IS NOT DISTINCT FROM k.category
    LEFT JOIN sh e ON e.feature = k.feature AND e.issue_year = k.issue_year - 1 AND e.category IS NOT DISTINCT FROM k.category
)
SELECT feature, issue_year, issue_year - 1 AS base_year, sum((a - e) * ln(a / e)) AS psi, CAST(count(*) AS INTEGER) AS categories
FROM j GROUP BY feature, issue_year
