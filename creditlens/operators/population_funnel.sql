-- population_funnel: raw rows to resolved and matured loans, and the exposure default rate move.
-- uses: data_quality_summary, executive_summary
WITH r AS (SELECT CAST(value AS BIGINT) AS raw_rows FROM data_quality_summary WHERE metric = 'raw_rows')
SELECT r.raw_rows, e.resolved_loans, e.matured_loans,
       e.resolved_loans / nullif(r.raw_rows, 0) AS resolved_share_of_raw,
       e.matured_loans / nullif(r.raw_rows, 0) AS matured_share_of_raw,
       e.matured_loans / nullif(e.resolved_loans, 0) AS matured_share_of_resolved,
       100 * (e.matured_exposure_default_rate - e.resolved_exposure_default_rate) AS exposure_default_rate_change_pp,
       (e.matured_exposure_default_rate - e.resolved_exposure_default_rate) / nullif(e.resolved_exposure_default_rate, 0) AS exposure_default_rate_relative_change
FROM r CROSS JOIN executive_summary e
