WITH RECURSIVE edges AS (
    SELECT a.article_id, b.article_id AS partner,
           count(*) / sum(count(*)) OVER (PARTITION BY a.article_id) AS part
    FROM order_lines a JOIN order_lines b USING (customer_id, t_dat)
    WHERE a.article_id <> b.article_id
    GROUP BY a.article_id, b.article_id
), scores (iteration, article_id, neighbours, n, score) AS (
    SELECT 0, article_id, count(*), count(*) OVER (), 1 / count(*) OVER ()
    FROM edges GROUP BY article_id
    UNION ALL
    SELECT iteration + 1, partner, count(*), n, 0.15::DOUBLE / n + 0.85 * sum(score * part)
    FROM scores JOIN edges USING (article_id)
    WHERE iteration < 20
    GROUP BY iteration, partner, n
)
SELECT article_id, neighbours, score FROM scores WHERE iteration = 20
