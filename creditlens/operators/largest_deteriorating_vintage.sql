-- largest_deteriorating_vintage: matured vintage (100+ loans) with the largest default-rate rise over the year before.
-- uses: vintage_performance
WITH v AS (
    SELECT * FROM vintage_performance WHERE population_scope = 'fully_matured' AND loans >= 100
), p AS (
    SELECT a.issue_year, b.issue_year AS previous_year, a.loans, b.loans AS previous_loans,
           a.default_rate, b.default_rate AS previous_default_rate,
           100 * (a.default_rate - b.default_rate) AS default_rate_change_pp,
           100 * (a.exposure_default_rate - b.exposure_default_rate) AS exposure_default_rate_change_pp,
           a.default_rate / nullif(b.default_rate, 0) AS default_rate_ratio
    FROM v a JOIN v b ON b.issue_year = a.issue_year - 1
)
SELECT 'fully_matured' AS population_scope, * FROM p
ORDER BY default_rate_change_pp DESC NULLS LAST, issue_year ASC LIMIT 1
