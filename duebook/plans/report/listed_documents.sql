-- Each document once for every customer and section that it may appear under.
SELECT place.customer_code, place.section_no, m.payment_term, d.*
FROM account_transactions d
JOIN (
    SELECT 3 AS account_type_code, account_id, account_id AS customer_code,
           1 AS section_no, 3 AS master_type
    FROM account_master
    UNION
    SELECT vendor_type_code, vendor_code, account_id, 2, 1 FROM account_relations
) place USING (account_type_code, account_id)
JOIN account_master m ON m.account_type_code = place.master_type AND m.account_id = d.account_id
WHERE d.account_id <> ''
