SELECT customer_id, t_dat AS purchase_date, (row_number() OVER visits)::INTEGER AS visit_no,
       (t_dat - lag(t_dat) OVER visits)::INTEGER AS gap_days,
       sum(price) AS total_sales, count(*) AS units,
       count(*) FILTER (t_dat > first_bought) AS repeat_units
FROM (SELECT *, min(t_dat) OVER (PARTITION BY customer_id, article_id) AS first_bought FROM facts)
GROUP BY customer_id, t_dat
WINDOW visits AS (PARTITION BY customer_id ORDER BY t_dat)
