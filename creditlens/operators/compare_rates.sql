-- compare_rates: resolved against fully matured default rate per vintage.
-- uses: vintage_performance
SELECT r.issue_year, r.default_rate AS baseline_rate, m.default_rate AS comparison_rate,
       100 * (m.default_rate - r.default_rate) AS change_percentage_points,
       (m.default_rate - r.default_rate) / nullif(r.default_rate, 0) AS relative_change
FROM vintage_performance r
LEFT JOIN vintage_performance m ON m.population_scope = 'fully_matured' AND m.issue_year IS NOT DISTINCT FROM r.issue_year
WHERE r.population_scope = 'resolved'
