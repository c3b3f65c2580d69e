-- uses: monthly_rollforward
SELECT *, if(billed_amount > 0,
             closing_balance::DOUBLE / billed_amount::DOUBLE * day(last_day(month_start)),
             NULL) AS days_outstanding
FROM (
    SELECT sales_channel_code, month_start,
           coalesce(sum(charged_amount - credited_amount), 0) AS billed_amount,
           coalesce(sum(r.closing_balance), 0) AS closing_balance
    FROM (
        SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS month_start
        FROM account_master WHERE account_type_code = 3
    )
    LEFT JOIN monthly_rollforward r USING (account_id, month_start)
    GROUP BY ALL
)
