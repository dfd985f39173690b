-- quarantine_tape_rows: fact rows that cannot yield a usable loan fact, with the first failing rule.
-- uses: fact_loan, tape_rows_numbered
WITH j AS (
    SELECT f.source_row_number, f.loan_id, t.id AS raw_id, t.issue_d, t.funded_amnt, t.term, t.loan_status AS raw_status,
           t.is_junk AS junk, f.issue_date, f.funded_amount, f.term_months, f.loan_status,
           abs(f.total_payment - (f.principal_received + f.interest_received + f.late_fees_received + f.recoveries)) > 0.02 AS cash_break
    FROM fact_loan f JOIN tape_rows_numbered t ON t.source_row_number = f.source_row_number
), r AS (
    SELECT *, CASE
        WHEN junk THEN 'junk_row'
        WHEN nullif(trim(raw_id), '') IS NULL THEN 'missing_id'
        WHEN issue_date IS NULL THEN 'bad_issue_date'
        WHEN funded_amount IS NULL THEN 'bad_funded_amount'
        WHEN term_months IS NULL THEN 'bad_term'
        WHEN loan_status IS NULL OR loan_status NOT IN ('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Fully Paid', 'Does not meet the credit policy. Status:Fully Paid', 'Late (31-120 days)', 'Late (16-30 days)', 'In Grace Period', 'Current') THEN 'unknown_status'
        WHEN cash_break THEN 'cash_flow_break' END AS reason
    FROM j
)
SELECT source_row_number, loan_id, reason,
       CASE reason WHEN 'missing_id' THEN raw_id WHEN 'bad_issue_date' THEN issue_d WHEN 'bad_funded_amount' THEN funded_amnt
                   WHEN 'bad_term' THEN term WHEN 'unknown_status' THEN raw_status END AS raw_value
FROM r WHERE reason IS NOT NULL
