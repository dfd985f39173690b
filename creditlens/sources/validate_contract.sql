-- validate_contract: every expected or delivered file against the 23-column input contract.
WITH paths AS (
    SELECT path FROM tape_files UNION SELECT 'landing/loan_tape/' || file_name FROM file_manifest
), h AS (
    SELECT path, length,
           rtrim(split_part(regexp_replace(decode(content), '^' || chr(65279), ''), chr(10), 1), chr(13)) AS header
    FROM tape_files
), n AS (
    SELECT path, length,
           CASE WHEN length > 0 THEN list_transform(regexp_extract_all(header, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                lambda f: trim(CASE WHEN length(trim(f)) >= 2 AND starts_with(trim(f), '"') AND ends_with(trim(f), '"')
                               THEN replace(trim(f)[2:-2], '""', '"') ELSE trim(f) END))
                ELSE CAST([] AS VARCHAR[]) END AS names
    FROM h
), r AS (
    SELECT ['id', 'loan_amnt', 'funded_amnt', 'out_prncp', 'term', 'int_rate', 'grade', 'sub_grade', 'annual_inc',
            'issue_d', 'loan_status', 'purpose', 'dti', 'addr_state', 'earliest_cr_line', 'total_pymnt',
            'total_rec_prncp', 'total_rec_int', 'total_rec_late_fee', 'recoveries', 'collection_recovery_fee',
            'last_pymnt_d', 'last_credit_pull_d'] AS req
), j AS (
    SELECT p.path, n.length, coalesce(n.names, CAST([] AS VARCHAR[])) AS names,
           list_sort(list_filter(r.req, lambda x: NOT list_contains(coalesce(n.names, CAST([] AS VARCHAR[])), x))) AS missing
    FROM paths p LEFT JOIN n ON n.path = p.path CROSS JOIN r
)
SELECT path, length IS NOT NULL AS exists,
       length IS NOT NULL AND length > 0 AND len(missing) = 0 AS valid,
       length AS file_size_bytes, CAST(len(names) AS INTEGER) AS column_count, 23 AS required_column_count,
       missing AS missing_columns
FROM j
