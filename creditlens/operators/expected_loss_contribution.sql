-- expected_loss_contribution: share of scenario expected loss and exposure per grade, status, vintage.
-- uses: expected_loss_scenarios
WITH t AS (
    SELECT scenario_key, sum(expected_loss) AS el, sum(exposure_at_default) AS ead
    FROM expected_loss_scenarios GROUP BY scenario_key
), s AS (
    SELECT scenario_key, 'grade' AS segment_type, grade AS segment_value, exposure_at_default, expected_loss FROM expected_loss_scenarios
    UNION ALL SELECT scenario_key, 'status', loan_status, exposure_at_default, expected_loss FROM expected_loss_scenarios
    UNION ALL SELECT scenario_key, 'vintage', CAST(issue_year AS VARCHAR), exposure_at_default, expected_loss FROM expected_loss_scenarios
), g AS (
    SELECT scenario_key, segment_type, segment_value, sum(exposure_at_default) AS exposure_at_default,
           sum(expected_loss) AS expected_loss
    FROM s WHERE segment_value IS NOT NULL GROUP BY scenario_key, segment_type, segment_value
)
SELECT g.scenario_key, g.segment_type, g.segment_value, g.exposure_at_default, g.expected_loss,
       g.expected_loss / nullif(t.el, 0) AS expected_loss_share,
       g.exposure_at_default / nullif(t.ead, 0) AS exposure_share
FROM g JOIN t USING (scenario_key)
