SELECT series, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_count
FROM (
    SELECT DISTINCT reference_number[:7] AS series, reference_number[8:]::BIGINT AS number
    FROM account_transactions
    WHERE application_code = 'Invoi' AND regexp_full_match(reference_number, '[A-Z]{3}[0-9]{13}')
)
QUALIFY missing_count > 0
