-- scenario_table: every configured scenario with its first failing validation rule.
WITH r AS (
    SELECT scenario_key, scenario_name, CAST(pd_multiplier AS DOUBLE) AS pd_multiplier,
           CASE WHEN scenario_name IS NULL OR trim(scenario_name) = '' THEN 'missing_name'
                WHEN pd_multiplier IS NULL THEN 'missing_multiplier'
                WHEN pd_multiplier <= 0 OR isnan(pd_multiplier) THEN 'non_positive_multiplier' END AS reason
    FROM scenarios
)
SELECT scenario_key, scenario_name, pd_multiplier, reason IS NULL AS is_valid, reason FROM r
