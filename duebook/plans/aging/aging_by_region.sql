-- uses: aged_items
SELECT (3 - grouping(country_code) - grouping(state_code) - grouping(city_code))::INT AS level_no,
       country_code, state_code, city_code, count(*) AS item_count,
       count(DISTINCT customer_code) AS customer_count, sum(amount) AS open_amount,
       sum(if(days_late > 0, amount, 0)) AS overdue_amount
FROM (
    SELECT i.*, coalesce(a.country_code, '') AS country_code,
           coalesce(a.state_code, '') AS state_code, coalesce(a.city_code, '') AS city_code
    FROM aged_items i
    LEFT JOIN account_profiles ON account_type_code = 3 AND account_id = customer_code
    LEFT JOIN (SELECT DISTINCT * FROM account_addresses) a USING (address_link_id)
)
GROUP BY ROLLUP (country_code, state_code, city_code)
HAVING count(*) > 0
