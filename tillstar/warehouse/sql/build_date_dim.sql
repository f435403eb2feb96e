SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month, monthname(d) AS month_name,
       weekofyear(d)::INTEGER AS week, day(d)::INTEGER AS day
FROM (SELECT unnest(generate_series(make_date(year(min(t_dat)), 1, 1),
                                    make_date(year(max(t_dat)), 12, 31), INTERVAL 1 DAY)) AS d
      FROM raw_transactions)
