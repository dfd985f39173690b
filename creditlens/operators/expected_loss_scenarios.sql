-- expected_loss_scenarios: expected loss by scenario, issue year, grade and status.
-- uses: score_open_book
SELECT scenario_key, scenario_name, pd_multiplier, issue_year, grade, loan_status,
       count(*) AS loans, sum(outstanding_principal) AS exposure_at_default, sum(expected_loss) AS expected_loss,
       sum(expected_loss) / nullif(sum(outstanding_principal), 0) AS expected_loss_rate,
       sum(outstanding_principal * scenario_pd) / nullif(sum(outstanding_principal), 0) AS exposure_weighted_pd,
       sum(outstanding_principal * scenario_lgd) / nullif(sum(outstanding_principal), 0) AS exposure_weighted_lgd
FROM score_open_book
GROUP BY scenario_key, scenario_name, pd_multiplier, issue_year, grade, loan_status
