SELECT * FROM (VALUES
    ('not_due', -9999999, 0),
    ('late_1_30', 1, 30),
    ('late_31_60', 31, 60),
    ('late_61_90', 61, 90),
    ('late_over_90', 91, 9999999)
) AS limits (bucket_name, first_day, last_day)
