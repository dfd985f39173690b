-- delinquency_spread: grades with the lowest and highest open-book delinquent-exposure rate.
-- uses: fact_loan
WITH grades AS (
    SELECT grade, count(*) AS loans,
           sum(outstanding_principal) FILTER (is_delinquent) / nullif(sum(outstanding_principal), 0) AS late_share
    FROM fact_loan WHERE is_open_book AND grade IS NOT NULL GROUP BY grade
), q AS (
    SELECT grade AS segment_value, loans, late_share AS r,
           row_number() OVER (ORDER BY late_share ASC, grade ASC) AS r_lo,
           row_number() OVER (ORDER BY late_share DESC, grade ASC) AS r_hi,
           count(*) OVER () AS n
    FROM grades
    WHERE loans >= 1000 AND late_share IS NOT NULL
)
SELECT a.segment_value AS low_grade, a.loans AS low_loans, a.r AS low_rate,
       b.segment_value AS high_grade, b.loans AS high_loans, b.r AS high_rate,
       b.r / nullif(a.r, 0) AS spread_multiple
FROM q a JOIN q b ON a.r_lo = 1 AND b.r_hi = 1
WHERE a.n >= 2
