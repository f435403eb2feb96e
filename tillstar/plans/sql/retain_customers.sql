SELECT * FROM raw_customers
WHERE customer_id IN (SELECT customer_id FROM raw_transactions WHERE t_dat <= DATE '2020-09-01')
