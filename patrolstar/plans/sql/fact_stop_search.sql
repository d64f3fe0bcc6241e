SELECT * FROM fact_stop_search
