-- Flags not named by any unflag request.
SELECT * FROM flags
WHERE transaction_id NOT IN (
    SELECT transaction_id FROM edit_requests WHERE action = 'unflag' AND transaction_id IS NOT NULL)
