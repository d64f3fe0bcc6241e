SELECT r.crime_id, r.release, max(r.outcome) AS last_outcome_category
FROM (SELECT c.crime_id, d.release, c.last_outcome_category AS outcome
      FROM clean_crime_r c JOIN deliveries d ON c.delivery_id = d.delivery_id
      WHERE c.reject_reason IS NULL AND c.crime_id IS NOT NULL) r
JOIN (SELECT c.crime_id, max(d.release) AS release
      FROM clean_crime_r c JOIN deliveries d ON c.delivery_id = d.delivery_id
      WHERE c.reject_reason IS NULL AND c.crime_id IS NOT NULL GROUP BY c.crime_id) m
  ON r.crime_id = m.crime_id AND r.release = m.release
GROUP BY r.crime_id, r.release
