-- uses: relation_arcs
WITH RECURSIVE reach (account, other) AS (
    SELECT a, a FROM relation_arcs
    UNION
    SELECT account, b FROM reach JOIN relation_arcs ON a = other
)
SELECT account.type AS account_type_code, account.id AS account_id,
       min(other.id) FILTER (other.type = 3) AS group_code,
       count(*) AS group_size, count(*) FILTER (other.type = 3) AS customer_count
FROM reach
GROUP BY ALL
