, applied AS (
  SELECT delivery_id, row_number() OVER (ORDER BY arrived_at, delivery_id) AS seq FROM (
    SELECT *, max(release) OVER (PARTITION BY feed, force_name, month ORDER BY arrived_at, delivery_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM deliveries) WHERE prior IS NULL OR release > prior),
acc_c AS (SELECT c.*, a.seq FROM clean_crime_r c JOIN applied a ON c.delivery_id = a.delivery_id WHERE c.reject_reason IS NULL),
acc_s AS (SELECT s.*, a.seq FROM clean_stops_r s JOIN applied a ON s.delivery_id = a.delivery_id WHERE s.reject_reason IS NULL),
firsts AS (
  SELECT 'dim_police_force' AS dimension, [force_name] AS member, min((seq, delivery_id)) AS f
  FROM (SELECT force_name, seq, delivery_id FROM acc_c UNION ALL SELECT force_name, seq, delivery_id FROM acc_s) GROUP BY force_name
  UNION ALL
  SELECT 'dim_crime_type', [crime_type], min((seq, delivery_id)) FROM acc_c GROUP BY crime_type
  UNION ALL
  SELECT 'dim_crime_outcome', [last_outcome_category], min((seq, delivery_id)) FROM acc_c GROUP BY last_outcome_category
  UNION ALL
  SELECT 'dim_search_outcome', [outcome], min((seq, delivery_id)) FROM acc_s GROUP BY outcome
  UNION ALL
  SELECT 'dim_demographics', [gender, age_range, self_defined_ethnicity, officer_defined_ethnicity], min((seq, delivery_id))
  FROM acc_s WHERE NOT (gender IS NULL AND age_range IS NULL AND self_defined_ethnicity IS NULL AND officer_defined_ethnicity IS NULL)
  GROUP BY gender, age_range, self_defined_ethnicity, officer_defined_ethnicity
  UNION ALL
  SELECT 'dim_search_detail', [type, legislation, object_of_search], min((seq, delivery_id)) FROM acc_s
  GROUP BY type, legislation, object_of_search)
SELECT dimension, member,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY f[1],
       member[1] NULLS FIRST, member[2] NULLS FIRST, member[3] NULLS FIRST, member[4] NULLS FIRST) AS INTEGER) AS key_value,
  f[2] AS first_delivery_id
FROM firsts
