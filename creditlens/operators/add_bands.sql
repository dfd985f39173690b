-- add_bands: the four risk bands per tape row.
-- uses: fact_loan
SELECT source_row_number, interest_rate_band, dti_band, income_band, loan_amount_band FROM fact_loan
