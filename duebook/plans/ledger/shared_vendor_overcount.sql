-- uses: account_nets
SELECT vendor_code, customer_count, coalesce(n.posting_count, 0) AS posting_count,
       coalesce(net, 0) AS vendor_balance,
       (coalesce(net, 0) * (customer_count - 1))::DECIMAL(38, 2) AS overcounted_balance
FROM (
    SELECT vendor_code, count(DISTINCT account_id) AS customer_count
    FROM account_relations WHERE vendor_type_code = 1 GROUP BY vendor_code
)
LEFT JOIN account_nets n ON n.account_type_code = 1 AND n.account_id = vendor_code
WHERE customer_count >= 2
