-- latest_loan_state: the latest delivered row of each loan and its number of distinct versions.
-- uses: loan_rows
WITH v AS (SELECT loan_id, count(DISTINCT fields) AS versions FROM loan_rows GROUP BY loan_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, source_file DESC, source_line DESC) AS rn
    FROM loan_rows
)
SELECT r.loan_id, v.versions, id, loan_amnt, funded_amnt, out_prncp, term, int_rate, grade, sub_grade, annual_inc, issue_d, loan_status, purpose, dti, addr_state, earliest_cr_line, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, collection_recovery_fee, last_pymnt_d, last_credit_pull_d, member_id, funded_amnt_inv, installment, emp_title, emp_length, home_ownership, verification_status, url, zip_code, title, "desc", delinq_2yrs, inq_last_6mths, mths_since_last_delinq, open_acc, pub_rec, revol_bal, revol_util, total_acc, initial_list_status, total_pymnt_inv, last_pymnt_amnt, application_type, tot_cur_bal, total_rev_hi_lim, policy_code, source_file, source_line, loaded_at
FROM ranked r JOIN v USING (loan_id) WHERE rn = 1
