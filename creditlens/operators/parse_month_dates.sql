-- parse_month_dates: first-of-month dates per tape row.
-- uses: fact_loan
SELECT source_row_number, issue_date, last_payment_date, last_credit_pull_date FROM fact_loan
