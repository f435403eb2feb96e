SELECT * FROM raw_articles SEMI JOIN working_set USING (article_id)
