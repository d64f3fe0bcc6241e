SELECT outcome_name, linked, unlinked, unknown,
  CASE WHEN linked + unlinked > 0 THEN linked * 100.0 / (linked + unlinked) END AS linked_rate
FROM (SELECT o.outcome_name,
        CAST(count(*) FILTER (WHERE f.is_linked_to_object = TRUE) AS BIGINT) AS linked,
        CAST(count(*) FILTER (WHERE f.is_linked_to_object = FALSE) AS BIGINT) AS unlinked,
        CAST(count(*) FILTER (WHERE f.is_linked_to_object IS NULL) AS BIGINT) AS unknown
      FROM fact_stop_search f JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
      GROUP BY o.outcome_name)
