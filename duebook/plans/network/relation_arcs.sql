-- Each relation in both directions, between accounts as structs that sort by id, then type.
WITH edges AS (
    SELECT {'id': vendor_code, 'type': vendor_type_code} AS a, {'id': account_id, 'type': 3} AS b
    FROM account_relations
)
SELECT a, b FROM edges UNION SELECT b, a FROM edges
