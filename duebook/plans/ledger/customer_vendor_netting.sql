-- uses: account_nets
SELECT *, own_balance + vendor_balance AS total_balance,
       CASE WHEN own_balance > 0 AND vendor_balance < 0 THEN least(own_balance, -vendor_balance)
            ELSE 0 END AS offset_amount
FROM (
    SELECT r.account_id AS customer_code, coalesce(any_value(own.net), 0) AS own_balance,
           count(*) AS vendor_count, coalesce(sum(vendor.net), 0) AS vendor_balance
    FROM (SELECT DISTINCT * FROM account_relations WHERE vendor_type_code = 1) r
    LEFT JOIN account_nets own ON own.account_type_code = 3 AND own.account_id = r.account_id
    LEFT JOIN account_nets vendor
           ON vendor.account_type_code = 1 AND vendor.account_id = r.vendor_code
    GROUP BY r.account_id
)
