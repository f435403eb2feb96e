SELECT min(t_dat) AS first_date, max(t_dat) AS last_date, count(*) AS rows_read
FROM raw_transactions
