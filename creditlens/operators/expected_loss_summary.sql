-- expected_loss_summary: expected loss per scenario and its change from the baseline.
-- uses: expected_loss_scenarios
WITH per AS (
    SELECT scenario_key, scenario_name, pd_multiplier, CAST(sum(loans) AS BIGINT) AS loans,
           sum(exposure_at_default) AS exposure_at_default, sum(expected_loss) AS expected_loss,
           sum(expected_loss) / nullif(sum(exposure_at_default), 0) AS expected_loss_rate,
           sum(exposure_at_default * exposure_weighted_pd) / nullif(sum(exposure_at_default), 0) AS exposure_weighted_pd,
           sum(exposure_at_default * exposure_weighted_lgd) / nullif(sum(exposure_at_default), 0) AS exposure_weighted_lgd
    FROM expected_loss_scenarios GROUP BY scenario_key, scenario_name, pd_multiplier
), b AS (SELECT expected_loss AS b_el, expected_loss_rate AS b_rate FROM per WHERE scenario_key = 'baseline')
SELECT per.*, expected_loss - b_el AS expected_loss_change,
       (expected_loss - b_el) / nullif(b_el, 0) AS expected_loss_relative_change,
       100 * (expected_loss_rate - b_rate) AS expected_loss_rate_change_pp
FROM per CROSS JOIN b
