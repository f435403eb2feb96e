WITH regular AS (
    SELECT article_id, price AS regular_price
    FROM facts WHERE price > 0 GROUP BY article_id, price
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY count(*) DESC, price DESC) = 1
)
SELECT month_key, garment_group_name, count(*) AS units,
       count(*) FILTER (price < regular_price) AS marked_down_units,
       sum(price) / sum(regular_price) AS price_realisation
FROM facts JOIN regular USING (article_id)
WHERE price > 0
GROUP BY ALL
