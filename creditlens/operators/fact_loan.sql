-- fact_loan: one typed row per landed tape row (DuckDB dialect), used to test the Spark build.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY source_file, source_line) AS source_row_number
    FROM loan_tape
), typed AS (
    SELECT
        coalesce(nullif(trim(id), ''), 'row-' || CAST(source_row_number AS VARCHAR)) AS loan_id,
        source_row_number,
        CASE WHEN regexp_full_match(trim(loan_amnt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(loan_amnt) AS DOUBLE) END AS loan_amount,
        CASE WHEN regexp_full_match(trim(funded_amnt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(funded_amnt) AS DOUBLE) END AS funded_amount,
        CASE WHEN regexp_full_match(trim(out_prncp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(out_prncp) AS DOUBLE) END AS outstanding_principal,
        CAST(nullif(regexp_extract(trim(term), '(36|60)', 1), '') AS INTEGER) AS term_months,
        CASE WHEN regexp_full_match(trim(replace(int_rate, '%', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(int_rate, '%', '')) AS DOUBLE) END AS interest_rate,
        upper(trim(grade)) AS grade,
        upper(trim(sub_grade)) AS sub_grade,
        CASE WHEN regexp_full_match(trim(annual_inc), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(annual_inc) AS DOUBLE) END AS annual_income,
        CASE
            WHEN regexp_full_match(trim(issue_d), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                THEN make_date(CAST(right(trim(issue_d), 4) AS INTEGER), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', left(trim(issue_d), 3)) + 2) / 3 AS INTEGER), 1)
            WHEN regexp_full_match(trim(issue_d), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}')
                THEN make_date(CASE WHEN CAST(right(trim(issue_d), 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(right(trim(issue_d), 2) AS INTEGER), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', left(trim(issue_d), 3)) + 2) / 3 AS INTEGER), 1)
        END AS issue_date,
        trim(loan_status) AS loan_status,
        lower(trim(purpose)) AS purpose,
        CASE WHEN regexp_full_match(trim(dti), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(dti) AS DOUBLE) END AS dti,
        upper(trim(addr_state)) AS state,
        trim(earliest_cr_line) AS earliest_credit_line,
        CASE WHEN regexp_full_match(trim(total_pymnt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_pymnt) AS DOUBLE) END AS total_payment,
        CASE WHEN regexp_full_match(trim(total_rec_prncp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_rec_prncp) AS DOUBLE) END AS principal_received,
        CASE WHEN regexp_full_match(trim(total_rec_int), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_rec_int) AS DOUBLE) END AS interest_received,
        CASE WHEN regexp_full_match(trim(total_rec_late_fee), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_rec_late_fee) AS DOUBLE) END AS late_fees_received,
        CASE WHEN regexp_full_match(trim(recoveries), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(recoveries) AS DOUBLE) END AS recoveries,
        CASE WHEN regexp_full_match(trim(collection_recovery_fee), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(collection_recovery_fee) AS DOUBLE) END AS collection_recovery_fee,
        CASE
            WHEN regexp_full_match(trim(last_pymnt_d), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                THEN make_date(CAST(right(trim(last_pymnt_d), 4) AS INTEGER), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', left(trim(last_pymnt_d), 3)) + 2) / 3 AS INTEGER), 1)
            WHEN regexp_full_match(trim(last_pymnt_d), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}')
                THEN make_date(CASE WHEN CAST(right(trim(last_pymnt_d), 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(right(trim(last_pymnt_d), 2) AS INTEGER), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', left(trim(last_pymnt_d), 3)) + 2) / 3 AS INTEGER), 1)
        END AS last_payment_date,
        CASE
            WHEN regexp_full_match(trim(last_credit_pull_d), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                THEN make_date(CAST(right(trim(last_credit_pull_d), 4) AS INTEGER), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', left(trim(last_credit_pull_d), 3)) + 2) / 3 AS INTEGER), 1)
            WHEN regexp_full_match(trim(last_credit_pull_d), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}')
                THEN make_date(CASE WHEN CAST(right(trim(last_credit_pull_d), 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(right(trim(last_credit_pull_d), 2) AS INTEGER), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', left(trim(last_credit_pull_d), 3)) + 2) / 3 AS INTEGER), 1)
        END AS last_credit_pull_date
    FROM numbered
), flagged AS (
    SELECT
        *,
        loan_status IN ('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off') AS is_default_strict,
        loan_status IN ('Fully Paid', 'Does not meet the credit policy. Status:Fully Paid') AS is_non_default_strict,
        loan_status IN ('Late (31-120 days)', 'Late (16-30 days)', 'In Grace Period') AS is_delinquent,
        loan_status IN ('Charged Off', 'Does not meet the credit policy. Status:Charged Off') AS is_charged_off,
        loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default')
            AND coalesce(outstanding_principal, 0) > 0 AS is_open_book,
        loan_status IN ('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Fully Paid', 'Does not meet the credit policy. Status:Fully Paid') AS is_model_eligible,
        CAST(year(issue_date) AS INTEGER) AS issue_year,
        CAST(issue_date + to_months(term_months) AS DATE) AS contractual_maturity_date,
        CAST(12 * (2019 - year(issue_date)) + (4 - month(issue_date)) AS BIGINT) AS months_on_book,
        greatest(coalesce(recoveries, 0) - coalesce(collection_recovery_fee, 0), 0) AS net_recovery,
        coalesce(total_payment, 0) - coalesce(collection_recovery_fee, 0) - coalesce(funded_amount, 0) AS net_cash_return
    FROM typed
), waterfall AS (
    SELECT
        *,
        CASE WHEN coalesce(is_charged_off, false) THEN greatest(coalesce(funded_amount, 0) - coalesce(principal_received, 0), 0) ELSE 0 END AS gross_principal_shortfall
    FROM flagged
)
SELECT
    loan_id, source_row_number, loan_amount, funded_amount, outstanding_principal, term_months,
    interest_rate, grade, sub_grade, annual_income, issue_date, issue_year, contractual_maturity_date,
    contractual_maturity_date <= DATE '2018-12-31' AS is_contractually_mature,
    months_on_book,
    CASE WHEN term_months IS NULL OR months_on_book IS NULL THEN 0 ELSE greatest(term_months - months_on_book, 0) END AS remaining_contract_months,
    loan_status, purpose, dti, state, earliest_credit_line, total_payment, principal_received,
    interest_received, late_fees_received, recoveries, collection_recovery_fee,
    CAST(net_recovery AS DOUBLE) AS net_recovery,
    CAST(least(net_recovery, gross_principal_shortfall) AS DOUBLE) AS principal_recovery_applied,
    CAST(gross_principal_shortfall AS DOUBLE) AS gross_principal_shortfall,
    CAST(CASE WHEN coalesce(is_charged_off, false) THEN gross_principal_shortfall - least(net_recovery, gross_principal_shortfall) ELSE 0 END AS DOUBLE) AS net_credit_loss,
    CAST(net_cash_return AS DOUBLE) AS net_cash_return,
    last_payment_date, last_credit_pull_date,
    is_default_strict, is_non_default_strict, is_delinquent, is_charged_off, is_open_book, is_model_eligible,
    CASE WHEN interest_rate < 10 THEN '<10%' WHEN interest_rate < 15 THEN '10-14.99%' WHEN interest_rate < 20 THEN '15-19.99%' WHEN interest_rate >= 20 THEN '20%+' END AS interest_rate_band,
    CASE WHEN dti < 10 THEN '<10' WHEN dti < 20 THEN '10-19.99' WHEN dti < 30 THEN '20-29.99' WHEN dti >= 30 THEN '30+' END AS dti_band,
    CASE WHEN annual_income < 40000 THEN '<$40k' WHEN annual_income < 75000 THEN '$40k-$74,999' WHEN annual_income < 125000 THEN '$75k-$124,999' WHEN annual_income >= 125000 THEN '$125k+' END AS income_band,
    CASE WHEN funded_amount < 5000 THEN '<$5k' WHEN funded_amount < 15000 THEN '$5k-$14,999' WHEN funded_amount < 25000 THEN '$15k-$24,999' WHEN funded_amount >= 25000 THEN '$25k+' END AS loan_amount_band
FROM waterfall
