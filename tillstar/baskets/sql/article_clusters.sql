WITH RECURSIVE lines AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS n FROM order_lines
), linked AS (
    SELECT a.article_id, b.article_id AS partner
    FROM lines a JOIN lines b USING (customer_id, t_dat)
    WHERE a.article_id <> b.article_id
    GROUP BY a.article_id, b.article_id, a.n, b.n
    HAVING count(*) >= 2 AND 10 * count(*) >= greatest(a.n, b.n)
), reach (origin, article_id) AS (
    SELECT article_id, article_id FROM lines
    UNION
    SELECT origin, partner FROM reach JOIN linked USING (article_id)
)
SELECT origin AS article_id, min(reach.article_id) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE linked.article_id = origin) AS links
FROM reach
GROUP BY origin
