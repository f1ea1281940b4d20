-- Statement lines per household and import outcome.
WITH card AS (
    SELECT 0 AS r, source_path, line_no, household_id,
           split_part(regexp_replace(source_path, '^.*/', ''), '_', 1) AS card,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS DATE) END AS txn_date,
           description, category AS old, type,
           CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS amount,
           COALESCE(memo, '') AS m
    FROM card_lines WHERE description IS DISTINCT FROM 'AUTOMATIC PAYMENT - THANK'
),
b AS (
    SELECT *, trim(replace(replace(withdrawal, '$', ''), ',', '')) AS w, trim(replace(replace(deposit, '$', ''), ',', '')) AS d
    FROM bank_lines
    WHERE NOT COALESCE(contains(lower(description), 'chase credit'), false) AND type IS DISTINCT FROM 'TRANSFER'
),
bank AS (
    SELECT 1 AS r, source_path, line_no, household_id, 'Schwab' AS card,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END AS txn_date,
           description, CAST(NULL AS VARCHAR) AS old, type,
           CAST((CASE WHEN d IS NULL OR d = '' THEN 0.00 WHEN regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(d AS DECIMAL(10,2)) END)
              - (CASE WHEN w IS NULL OR w = '' THEN 0.00 WHEN regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(w AS DECIMAL(10,2)) END)
                AS DECIMAL(10,2)) AS amount,
           '' AS m
    FROM b
),
u AS (SELECT * FROM card UNION ALL SELECT * FROM bank),
rm AS (
    SELECT u.source_path, u.line_no, arg_min(rl.category, rl.priority) AS rule_category, MIN(rl.priority) AS p
    FROM u JOIN rules rl ON contains(lower(u.description), lower(rl.keyword))
    GROUP BY u.source_path, u.line_no
),
o AS (SELECT household_id, description, MAX(category) AS answer FROM overrides GROUP BY ALL),
j AS (
    SELECT u.*, rm.rule_category, rm.p, o.answer,
           (u.old IS NULL OR u.old = '' OR u.old IN ('Bills & Utilities', 'Professional Services', 'Personal')) AS vague
    FROM u LEFT JOIN rm USING (source_path, line_no)
    LEFT JOIN o ON o.household_id = u.household_id AND o.description = u.description
),
cat AS (
    SELECT r, source_path, line_no, household_id, card, txn_date, description, type, amount,
           txn_date IS NOT NULL AND amount IS NOT NULL AS valid,
           CASE WHEN r = 0 THEN
                CASE WHEN p IS NOT NULL THEN rule_category WHEN NOT vague THEN old WHEN answer = 'EXCLUDE' THEN NULL
                     WHEN answer IS NOT NULL THEN answer ELSE NULLIF(old, '') END
                ELSE CASE WHEN p IS NOT NULL THEN rule_category WHEN answer = 'EXCLUDE' THEN NULL ELSE answer END
           END AS category,
           CASE WHEN r = 0 THEN
                CASE WHEN p IS NOT NULL THEN m || ' Category updated via script from ' || COALESCE(old, 'None')
                     WHEN NOT vague OR answer = 'EXCLUDE' THEN m
                     WHEN answer IS NOT NULL THEN m || ' Category replaced by user via script from ' || COALESCE(old, 'None')
                     ELSE m END
                ELSE CASE WHEN p IS NOT NULL THEN ' Category assigned automatically via script'
                          WHEN answer = 'EXCLUDE' THEN '' WHEN answer IS NOT NULL THEN ' Category assigned by user via script'
                          ELSE '' END
           END AS memo
    FROM j
),
marked AS (
    SELECT c.*,
           (c.household_id IS NOT NULL AND c.card IS NOT NULL AND c.txn_date IS NOT NULL AND c.description IS NOT NULL
            AND c.amount IS NOT NULL)
           AND (EXISTS (SELECT 1 FROM ledger l WHERE l.household_id = c.household_id AND l.card = c.card
                        AND l.txn_date = c.txn_date AND l.description = c.description AND l.amount = c.amount)
                OR ROW_NUMBER() OVER (PARTITION BY c.household_id, c.card, c.txn_date, c.description, c.amount
                                      ORDER BY c.r, c.source_path, c.line_no) > 1) AS duplicate
    FROM cat c WHERE c.valid
),
outcome AS (
    SELECT household_id, 'filtered' AS status FROM card_lines WHERE description IS NOT DISTINCT FROM 'AUTOMATIC PAYMENT - THANK'
    UNION ALL
    SELECT household_id, 'filtered' FROM bank_lines
    WHERE COALESCE(contains(lower(description), 'chase credit'), false) OR type IS NOT DISTINCT FROM 'TRANSFER'
    UNION ALL
    SELECT household_id, 'invalid' FROM cat WHERE NOT valid
    UNION ALL
    SELECT household_id, CASE WHEN duplicate THEN 'duplicate' ELSE 'inserted' END FROM marked
)
SELECT household_id, status, COUNT(*) AS lines FROM outcome GROUP BY ALL
