SELECT DISTINCT ON (account_type_code, account_id)
       account_type_code, account_id, code AS salesperson_code,
       coalesce(description, '') AS salesperson_full_name, start_date
FROM salesperson_assignments
JOIN code_definitions ON code_set = 'salesperson' AND code = representative_id
ORDER BY start_date DESC NULLS LAST, code
