SELECT * FROM build_fact_relevance_ranks WHERE rank_position <= 10
