-- Terms that the SQL definitions of the queries build on.
WITH
-- The dimensions: distinct modelled rows, numbered in ascending order.
d_article AS (
    SELECT row_number() OVER (ORDER BY
               article_id, product_code NULLS FIRST, product_type_no NULLS FIRST,
               product_group_name NULLS FIRST, graphical_appearance_no NULLS FIRST,
               colour_group_name NULLS FIRST, garment_group_name NULLS FIRST
           )::INTEGER AS article_key, *
    FROM (SELECT DISTINCT article_id, product_code, product_type_no, product_group_name,
                          graphical_appearance_no, colour_group_name, garment_group_name
          FROM raw_articles WHERE article_id IS NOT NULL)
),
d_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id, age NULLS FIRST, postal_code NULLS FIRST
           )::INTEGER AS customer_key, *
    FROM (SELECT DISTINCT customer_id, age, postal_code
          FROM raw_customers WHERE customer_id IS NOT NULL)
),
-- The row that stands for each id.
articles AS (
    SELECT * FROM d_article QUALIFY article_key = max(article_key) OVER (PARTITION BY article_id)
),
customers AS (
    SELECT * FROM d_customer
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
),
channels (sales_channel_id, channel_name) AS (VALUES (1, 'Store'), (2, 'Online')),
-- Loadable purchases of the log, and loadable messages of the feed, with all their attributes.
facts AS (
    SELECT *, year(t_dat)::INTEGER AS year, month(t_dat)::INTEGER AS month,
           strftime(t_dat, '%Y-%m') AS month_key, date_trunc('month', t_dat)::DATE AS month_start
    FROM raw_transactions
    JOIN articles USING (article_id)
    JOIN customers USING (customer_id)
    JOIN channels USING (sales_channel_id)
    WHERE t_dat IS NOT NULL AND isfinite(price)
),
feed_facts AS (
    SELECT *, strftime(t_dat, '%Y-%m') AS month_key
    FROM (SELECT DISTINCT * FROM transaction_feed)
    JOIN articles USING (article_id)
    JOIN customers USING (customer_id)
    JOIN channels USING (sales_channel_id)
    WHERE t_dat IS NOT NULL AND isfinite(price)
),
order_lines AS (
    SELECT DISTINCT customer_id, t_dat, article_id, product_type_no
    FROM facts WHERE channel_name = 'Online'
),
-- The inputs as a sample holds them, with null for empty text.
purchase_rows AS (SELECT * REPLACE (nullif(customer_id, '') AS customer_id) FROM raw_transactions),
article_rows AS (
    SELECT article_id, product_code, product_type_no,
           nullif(product_group_name, '') AS product_group_name, graphical_appearance_no,
           nullif(colour_group_name, '') AS colour_group_name,
           nullif(garment_group_name, '') AS garment_group_name
    FROM raw_articles
),
customer_rows AS (
    SELECT nullif(customer_id, '') AS customer_id, age, nullif(postal_code, '') AS postal_code
    FROM raw_customers
),
working_set AS (
    SELECT * FROM purchase_rows WHERE t_dat BETWEEN DATE '2020-03-01' AND DATE '2020-09-01'
),
default_sample AS (
    SELECT * FROM purchase_rows
    WHERE t_dat >= (SELECT (max(t_dat) - INTERVAL 6 MONTH)::DATE FROM raw_transactions)
),
-- Every field of the CSV exports under its column's name. Record 1 is the header, and records
-- with another number of fields are left out.
export_records AS (
    SELECT file_name, dataset, record_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_name, dataset,
                 unnest(records) AS record, generate_subscripts(records, 1) AS record_no
          FROM (SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                             '(?:"[^"]*"|[^"\r\n])+') AS records
                FROM csv_exports))
),
export_fields AS (
    SELECT r.file_name, r.dataset, r.record_no,
           unnest(h.fields) AS column_name, unnest(r.fields) AS field
    FROM export_records r
    JOIN export_records h ON h.file_name = r.file_name AND h.record_no = 1
    WHERE len(r.fields) = len(h.fields)
)
