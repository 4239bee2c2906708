-- Number of documents.
SELECT CAST(count(review) AS BIGINT) AS n_docs FROM hotel_reviews
