-- Every review row as text.
SELECT CAST(review_id AS VARCHAR) AS review_id, review, rating FROM hotel_reviews
