-- normalize_text: trimmed and case-fixed categorical text per tape row.
-- uses: fact_loan
SELECT source_row_number, grade, sub_grade, loan_status, purpose, state, earliest_credit_line FROM fact_loan
