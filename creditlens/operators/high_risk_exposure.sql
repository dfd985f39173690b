-- high_risk_exposure: open-book EAD and expected loss in grades E, F and G per scenario.
-- uses: score_open_book
SELECT scenario_key,
       count(*) FILTER (WHERE grade IN ('E', 'F', 'G')) AS high_risk_loans,
       sum(outstanding_principal) FILTER (WHERE grade IN ('E', 'F', 'G')) AS high_risk_ead,
       sum(expected_loss) FILTER (WHERE grade IN ('E', 'F', 'G')) AS high_risk_expected_loss,
       sum(outstanding_principal) AS total_ead, sum(expected_loss) AS total_expected_loss,
       sum(outstanding_principal) FILTER (WHERE grade IN ('E', 'F', 'G')) / nullif(sum(outstanding_principal), 0) AS high_risk_ead_share,
       sum(expected_loss) FILTER (WHERE grade IN ('E', 'F', 'G')) / nullif(sum(expected_loss), 0) AS high_risk_el_share
FROM score_open_book GROUP BY scenario_key
