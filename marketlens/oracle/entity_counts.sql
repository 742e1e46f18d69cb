SELECT (SELECT COUNT(*) FROM buyers) AS customer_ids,
       (SELECT COUNT(DISTINCT customer_unique_id) FROM buyers) AS unique_people,
       (SELECT COUNT(review_comment_message) FROM (SELECT DISTINCT * FROM order_reviews)) AS reviews_with_text
