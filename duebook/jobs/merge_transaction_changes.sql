-- uses: judged_changes
SELECT * EXCLUDE (change_id, change_type, verdict)
FROM (
    SELECT * FROM judged_changes WHERE verdict = 'ok' AND change_type IN ('U', 'D')
    UNION ALL BY NAME
    SELECT * FROM account_transactions
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'D'
