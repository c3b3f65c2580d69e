-- uses: aged_items
SELECT bucket, grouping(office_code) = 1 AS all_offices, office_code,
       grouping(sales_channel_code) = 1 AS all_channels, sales_channel_code,
       count(*) AS item_count, count(DISTINCT customer_code) AS customer_count,
       sum(amount) AS open_amount
FROM aged_items LEFT JOIN account_master ON account_type_code = 3 AND account_id = customer_code
GROUP BY bucket, CUBE (office_code, sales_channel_code)
