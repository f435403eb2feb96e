SELECT product_group_name,
       sum(price) FILTER (month IN (12, 1, 2)) AS winter,
       sum(price) FILTER (month IN (3, 4, 5)) AS spring,
       sum(price) FILTER (month IN (6, 7, 8)) AS summer,
       sum(price) FILTER (month IN (9, 10, 11)) AS autumn,
       sum(price) AS total_sales
FROM facts
GROUP BY ALL
