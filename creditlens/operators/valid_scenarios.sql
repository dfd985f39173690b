-- valid_scenarios: scenarios with a name and a positive multiplier.
SELECT scenario_key, scenario_name, pd_multiplier FROM scenarios
WHERE scenario_name IS NOT NULL AND trim(scenario_name) <> '' AND pd_multiplier IS NOT NULL
  AND pd_multiplier > 0 AND NOT isnan(pd_multiplier)
