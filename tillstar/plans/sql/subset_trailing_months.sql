SELECT min(t_dat) AS first_date, max(t_dat) AS last_date,
       (max(t_dat) - INTERVAL 6 MONTH)::DATE AS start_date, count(*) AS rows_read,
       (SELECT count(*) FROM default_sample) AS rows_kept,
       (SELECT count(DISTINCT strftime(t_dat, '%Y-%m')) FROM default_sample) AS months_written,
       (SELECT count(*) FROM article_rows SEMI JOIN default_sample USING (article_id))
           AS articles_kept,
       (SELECT count(*) FROM customer_rows SEMI JOIN default_sample USING (customer_id))
           AS customers_kept
FROM raw_transactions
