-- uses: relation_arcs, account_nets
WITH RECURSIVE accounts AS (
    SELECT DISTINCT {'id': account_id, 'type': account_type_code} AS account, tax_number, net
    FROM account_master
    LEFT JOIN account_nets USING (account_type_code, account_id)
    LEFT JOIN account_profiles USING (account_type_code, account_id)
    LEFT JOIN account_addresses USING (address_link_id)
), arcs AS (
    SELECT a, b FROM relation_arcs JOIN accounts x ON x.account = a JOIN accounts y ON y.account = b
    UNION
    SELECT x.account, y.account FROM accounts x JOIN accounts y USING (tax_number)
    WHERE tax_number <> ''
), reach (account, other) AS (
    SELECT account, account FROM accounts
    UNION
    SELECT account, b FROM reach JOIN arcs ON a = other
)
SELECT head.id AS group_account_id, head.type AS group_type_code, count(*) AS account_count,
       coalesce(sum(net), 0) AS net_balance
FROM (SELECT account, min(other) AS head FROM reach GROUP BY account) JOIN accounts USING (account)
GROUP BY ALL
