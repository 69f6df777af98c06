SELECT * FROM build_serp_targets WHERE index <= 50
