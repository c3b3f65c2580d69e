SELECT account_type_code, account_id, count(*) AS posting_count,
       coalesce(sum(amount_debit), 0) - coalesce(sum(amount_credit), 0) AS net
FROM general_ledger
GROUP BY ALL
