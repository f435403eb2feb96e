WITH price_points AS (SELECT article_id, price, count(*) AS units FROM facts GROUP BY ALL),
regular AS (
    SELECT article_id, first(price ORDER BY units DESC, price DESC) AS regular_price
    FROM price_points WHERE price > 0 GROUP BY article_id
)
SELECT *, CASE WHEN price <= 0 THEN 'not_positive'
               WHEN price * 10 < regular_price THEN 'too_low'
               WHEN price > regular_price * 10 THEN 'too_high' END AS finding
FROM price_points LEFT JOIN regular USING (article_id)
WHERE finding IS NOT NULL
