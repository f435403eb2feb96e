WITH sold AS (
    SELECT article_id, round(sum(price), 4) AS total_sales, round(total_sales * 10000) AS amount
    FROM facts GROUP BY article_id HAVING total_sales > 0
)
SELECT article_id, row_number() OVER best_first AS sales_rank, total_sales,
       sum(amount) OVER best_first / sum(amount) OVER () AS cumulative_share,
       CASE WHEN (sum(amount) OVER best_first - amount) / sum(amount) OVER () < 0.80 THEN 'A'
            WHEN (sum(amount) OVER best_first - amount) / sum(amount) OVER () < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM sold
WINDOW best_first AS (ORDER BY total_sales DESC, article_id)
