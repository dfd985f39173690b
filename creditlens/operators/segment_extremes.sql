-- segment_extremes: safest and riskiest segment per type among segments of at least 1000 loans.
-- uses: segment_performance
WITH q AS (
    SELECT * FROM segment_performance
    WHERE segment_type IN ('grade', 'interest_rate_band', 'dti_band', 'term', 'purpose') AND loans >= 1000
), lo AS (
    SELECT segment_type, segment_value, loans, default_rate,
           row_number() OVER (PARTITION BY segment_type ORDER BY default_rate ASC, segment_value ASC) AS r_lo,
           row_number() OVER (PARTITION BY segment_type ORDER BY default_rate DESC, segment_value ASC) AS r_hi,
           count(*) OVER (PARTITION BY segment_type) AS n
    FROM q
)
SELECT a.segment_type, a.n AS qualifying_segments, a.segment_value AS low_segment, a.loans AS low_loans,
       a.default_rate AS low_default_rate, b.segment_value AS high_segment, b.loans AS high_loans,
       b.default_rate AS high_default_rate, 100 * (b.default_rate - a.default_rate) AS gap_pp,
       CASE WHEN a.default_rate = 0 THEN 0.0 ELSE b.default_rate / a.default_rate END AS risk_multiple
FROM lo a JOIN lo b ON a.segment_type = b.segment_type AND a.r_lo = 1 AND b.r_hi = 1
WHERE a.n >= 2
