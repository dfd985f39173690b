-- loan_rows: tape rows with a usable id that are not junk rows, with their loan id.
SELECT trim(id) AS loan_id, row(id, loan_amnt, funded_amnt, out_prncp, term, int_rate, grade, sub_grade, annual_inc, issue_d, loan_status, purpose, dti, addr_state, earliest_cr_line, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, collection_recovery_fee, last_pymnt_d, last_credit_pull_d, member_id, funded_amnt_inv, installment, emp_title, emp_length, home_ownership, verification_status, url, zip_code, title, "desc", delinq_2yrs, inq_last_6mths, mths_since_last_delinq, open_acc, pub_rec, revol_bal, revol_util, total_acc, initial_list_status, total_pymnt_inv, last_pymnt_amnt, application_type, tot_cur_bal, total_rev_hi_lim, policy_code) AS fields, *
FROM loan_tape
WHERE nullif(trim(id), '') IS NOT NULL AND NOT (loan_amnt IS NULL AND funded_amnt IS NULL AND out_prncp IS NULL AND term IS NULL AND int_rate IS NULL AND grade IS NULL AND sub_grade IS NULL AND annual_inc IS NULL AND issue_d IS NULL AND loan_status IS NULL AND purpose IS NULL AND dti IS NULL AND addr_state IS NULL AND earliest_cr_line IS NULL AND total_pymnt IS NULL AND total_rec_prncp IS NULL AND total_rec_int IS NULL AND total_rec_late_fee IS NULL AND recoveries IS NULL AND collection_recovery_fee IS NULL AND last_pymnt_d IS NULL AND last_credit_pull_d IS NULL)
