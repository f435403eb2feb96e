WITH weeks AS (
    SELECT product_group_name, article_id, ln(avg(price)) AS x, ln(count(*)) AS y
    FROM facts WHERE price > 0 GROUP BY product_group_name, article_id, date_trunc('week', t_dat)
), centred AS (
    SELECT * REPLACE (x - avg(x) OVER article AS x, y - avg(y) OVER article AS y)
    FROM weeks WINDOW article AS (PARTITION BY article_id)
)
SELECT product_group_name, count(DISTINCT article_id) AS articles, count(*) AS observations,
       CASE WHEN sum(x * x) >= 1e-9 THEN round(sum(x * y) / sum(x * x), 6) END AS elasticity
FROM centred
GROUP BY ALL
