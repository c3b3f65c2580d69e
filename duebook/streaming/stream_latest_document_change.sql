SELECT transaction_id, change_id, count(*) OVER document AS change_count,
       change_type, account_id, current_balance
FROM (SELECT DISTINCT * FROM transaction_feed)
WHERE change_type IN ('U', 'D') AND transaction_id IS NOT NULL
WINDOW document AS (PARTITION BY transaction_id)
QUALIFY change_id = max(change_id) OVER document
