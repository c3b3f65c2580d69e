SELECT account_type_code, account_id, count(*) AS estimated_documents,
       (sum(count(*)) OVER ())::BIGINT AS total_documents
FROM account_transactions
WHERE account_type_code IS NOT NULL AND account_id IS NOT NULL
GROUP BY account_type_code, account_id
QUALIFY estimated_documents >= 0.0015 * total_documents
