-- top_default_contributors: the purpose segment contributing most to matured defaults.
-- uses: segment_performance
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY default_contribution DESC NULLS LAST, segment_value ASC) AS INTEGER) AS rank,
           segment_value, default_contribution, exposure_share, default_rate, loans
    FROM segment_performance WHERE segment_type = 'purpose'
) WHERE rank <= 1
