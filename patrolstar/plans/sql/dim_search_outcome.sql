SELECT * FROM dim_search_outcome
