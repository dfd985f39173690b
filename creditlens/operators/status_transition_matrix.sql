-- status_transition_matrix: first against latest status of loans delivered in two or more versions.
-- uses: loan_rows
WITH v AS (SELECT loan_id, count(DISTINCT fields) AS versions FROM loan_rows GROUP BY loan_id),
o AS (
    SELECT loan_id, loan_status, funded_amnt,
           row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at, source_file, source_line) AS first_rn,
           row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, source_file DESC, source_line DESC) AS last_rn
    FROM loan_rows
), p AS (
    SELECT trim(f.loan_status) AS from_status, trim(l.loan_status) AS to_status,
           CASE WHEN regexp_full_match(trim(l.funded_amnt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.funded_amnt) AS DOUBLE) END AS funded
    FROM o f JOIN o l ON f.loan_id = l.loan_id AND f.first_rn = 1 AND l.last_rn = 1
    JOIN v ON v.loan_id = f.loan_id AND v.versions >= 2
)
SELECT from_status, to_status, count(*) AS loans, sum(funded) AS funded_exposure FROM p GROUP BY from_status, to_status
