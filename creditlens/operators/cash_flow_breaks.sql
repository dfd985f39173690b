-- cash_flow_breaks: fact rows whose total payment misses its cash components by more than 0.02.
-- uses: fact_loan
SELECT source_row_number, loan_id, loan_status, total_payment,
       principal_received + interest_received + late_fees_received + recoveries AS component_sum,
       total_payment - (principal_received + interest_received + late_fees_received + recoveries) AS gap
FROM fact_loan
WHERE abs(total_payment - (principal_received + interest_received + late_fees_received + recoveries)) > 0.02
