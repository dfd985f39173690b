-- add_seasoning: months on book and remaining contract months per tape row.
-- uses: fact_loan
SELECT source_row_number, months_on_book, remaining_contract_months FROM fact_loan
