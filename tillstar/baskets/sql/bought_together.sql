WITH lines AS (SELECT *, count(*) OVER (PARTITION BY article_id) AS n FROM order_lines)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS shared_orders,
       a.n AS orders_a, b.n AS orders_b,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT (customer_id, t_dat)) FROM lines) / (a.n * b.n) AS lift
FROM lines a JOIN lines b USING (customer_id, t_dat)
WHERE a.article_id < b.article_id
GROUP BY a.article_id, b.article_id, a.n, b.n
HAVING count(*) >= 3
