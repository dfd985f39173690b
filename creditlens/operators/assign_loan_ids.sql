-- assign_loan_ids: file-order row numbers and loan ids.
-- uses: fact_loan
SELECT source_row_number, loan_id FROM fact_loan
