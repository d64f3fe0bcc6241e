, rel AS (
  SELECT force_name, month, release, min(delivery_id) AS delivery_id,
    row_number() OVER (PARTITION BY force_name, month ORDER BY release) AS rel_no
  FROM deliveries WHERE feed = 'crime' GROUP BY force_name, month, release),
ids AS (
  SELECT r.force_name, r.month, r.rel_no, c.crime_id, min(c.last_outcome_category) AS outcome, count(*) AS occ
  FROM clean_crime_r c JOIN rel r ON c.delivery_id = r.delivery_id
  WHERE c.reject_reason IS NULL AND c.crime_id IS NOT NULL GROUP BY ALL)
SELECT a.outcome AS from_outcome, b.outcome AS to_outcome, CAST(count(*) AS BIGINT) AS crimes
FROM ids a JOIN ids b ON a.force_name = b.force_name AND a.month = b.month AND a.crime_id = b.crime_id
  AND b.rel_no = a.rel_no + 1
WHERE a.occ = 1 AND b.occ = 1
GROUP BY ALL
