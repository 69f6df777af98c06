SELECT * FROM build_fact_reviews WHERE coalesce(review_date, extracted_at::DATE) >= DATE '2026-05-01' - 30
