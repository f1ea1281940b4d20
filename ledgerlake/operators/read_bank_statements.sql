-- Bank lines as typed rows with signed amounts, card payments and transfers dropped.
WITH b AS (
    SELECT *, trim(replace(replace(withdrawal, '$', ''), ',', '')) AS w, trim(replace(replace(deposit, '$', ''), ',', '')) AS d
    FROM bank_lines
    WHERE NOT COALESCE(contains(lower(description), 'chase credit'), false)
      AND type IS DISTINCT FROM 'TRANSFER'
),
v AS (
    SELECT *,
        CASE WHEN w IS NULL OR w = '' THEN 0.00
             WHEN regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(w AS DECIMAL(10,2)) END AS wv,
        CASE WHEN d IS NULL OR d = '' THEN 0.00
             WHEN regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(d AS DECIMAL(10,2)) END AS dv
    FROM b
)
SELECT source_path, line_no, household_id, 'Schwab' AS card,
       CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END AS txn_date,
       description, type, CAST(dv - wv AS DECIMAL(10,2)) AS amount, '' AS memo,
       (regexp_full_match(COALESCE(trim(date), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND try_strptime(trim(date), '%m/%d/%Y') IS NOT NULL AND dv IS NOT NULL AND wv IS NOT NULL) AS valid
FROM v
