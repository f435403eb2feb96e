WITH names AS (
    FROM articles UNPIVOT (
        spelling FOR column_name IN (product_group_name, colour_group_name, garment_group_name))
)
SELECT column_name, spelling, count(*) AS members,
       first(spelling) OVER (PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' ')))
                             ORDER BY count(*) DESC, spelling) AS usual_spelling
FROM names
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
