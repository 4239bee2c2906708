-- Cleaned review text.
SELECT review_id, regexp_replace(trim(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '[^a-z0-9]+', ' ', 'g') AS clean_text FROM hotel_reviews WHERE review IS NOT NULL
