SELECT month_key, count(cents) AS units,
       sum(price) FILTER (cents IS NOT NULL) AS double_sales,
       sum(cents)::DECIMAL(20, 2) AS cent_sales,
       count(*) FILTER (cents::VARCHAR::DOUBLE <> price) AS changed_units,
       count(*) FILTER (cents = 0 AND price <> 0) AS zeroed_units,
       count(*) - count(cents) AS overflow_units
FROM (SELECT *, try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS cents FROM facts)
GROUP BY ALL
