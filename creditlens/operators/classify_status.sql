-- classify_status: the six status flags per tape row.
-- uses: fact_loan
SELECT source_row_number, is_default_strict, is_non_default_strict, is_delinquent, is_charged_off,
       is_open_book, is_model_eligible
FROM fact_loan
