-- New ids for the valid statement rows, in input order after the largest ledger id.
WITH card AS (
    SELECT 'card' AS source, 0 AS r, source_path, line_no, household_id,
           split_part(regexp_replace(source_path, '^.*/', ''), '_', 1) AS card,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS DATE) END AS txn_date,
           description,
           CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS amount
    FROM card_lines WHERE description IS DISTINCT FROM 'AUTOMATIC PAYMENT - THANK'
),
b AS (
    SELECT *, trim(replace(replace(withdrawal, '$', ''), ',', '')) AS w, trim(replace(replace(deposit, '$', ''), ',', '')) AS d
    FROM bank_lines
    WHERE NOT COALESCE(contains(lower(description), 'chase credit'), false) AND type IS DISTINCT FROM 'TRANSFER'
),
bank AS (
    SELECT 'bank' AS source, 1 AS r, source_path, line_no, household_id, 'Schwab' AS card,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END AS txn_date,
           description,
           CAST((CASE WHEN d IS NULL OR d = '' THEN 0.00 WHEN regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(d AS DECIMAL(10,2)) END)
              - (CASE WHEN w IS NULL OR w = '' THEN 0.00 WHEN regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(w AS DECIMAL(10,2)) END)
                AS DECIMAL(10,2)) AS amount
    FROM b
),
u AS (SELECT * FROM card UNION ALL SELECT * FROM bank)
SELECT source_path, line_no,
       (SELECT COALESCE(MAX(id), 0) FROM ledger) + ROW_NUMBER() OVER (ORDER BY r, source_path, line_no) AS id
FROM u WHERE txn_date IS NOT NULL AND amount IS NOT NULL
