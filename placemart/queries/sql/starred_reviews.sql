-- The review fact with `stars`: the rating if it is one to five.
SELECT *, if(rating BETWEEN 1 AND 5, rating, NULL) AS stars FROM build_fact_reviews
