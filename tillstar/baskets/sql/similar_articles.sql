WITH audiences AS (
    SELECT customer_id, article_id, count(*) OVER (PARTITION BY article_id) AS n
    FROM order_lines GROUP BY customer_id, article_id QUALIFY n >= 5
)
SELECT a.article_id AS article_a, b.article_id AS article_b, a.n AS buyers_a, b.n AS buyers_b,
       count(*) AS shared_buyers, count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences a JOIN audiences b USING (customer_id)
WHERE a.article_id < b.article_id
GROUP BY a.article_id, b.article_id, a.n, b.n
HAVING similarity >= 0.25
