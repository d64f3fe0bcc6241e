SELECT * FROM dim_search_detail
