-- add_maturity: issue year, maturity date and maturity flag per tape row.
-- uses: fact_loan
SELECT source_row_number, issue_year, contractual_maturity_date, is_contractually_mature FROM fact_loan
