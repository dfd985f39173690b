-- parse_numerics: parsed money, rate, ratio and term values per tape row.
-- uses: fact_loan
SELECT source_row_number, loan_amount, funded_amount, outstanding_principal, interest_rate, annual_income, dti,
       total_payment, principal_received, interest_received, late_fees_received, recoveries,
       collection_recovery_fee, term_months
FROM fact_loan
