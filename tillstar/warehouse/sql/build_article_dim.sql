SELECT * FROM d_article
