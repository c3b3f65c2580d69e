SELECT owner.customer_code, l.*
FROM general_ledger l
JOIN (
    SELECT DISTINCT account_type_code, account_id, account_id AS customer_code
    FROM general_ledger WHERE account_type_code = 3
    UNION
    SELECT vendor_type_code, vendor_code, account_id FROM account_relations WHERE vendor_type_code = 1
) owner ON owner.account_type_code = l.account_type_code
       AND owner.account_id IS NOT DISTINCT FROM l.account_id
