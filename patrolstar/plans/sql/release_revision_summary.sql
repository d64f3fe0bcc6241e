, rel AS (
  SELECT force_name, month, release, min(delivery_id) AS delivery_id FROM deliveries WHERE feed = 'crime'
  GROUP BY force_name, month, release),
fm AS (
  SELECT force_name, month, count(*) AS n_releases, min(release) AS first_release, max(release) AS latest_release
  FROM rel GROUP BY force_name, month HAVING count(*) >= 2),
side AS (
  SELECT fm.force_name, fm.month, r.release = fm.first_release AS is_first, c.crime_id,
    count(*) AS occ, min(c.last_outcome_category) AS outcome
  FROM fm JOIN rel r ON r.force_name = fm.force_name AND r.month = fm.month
    AND (r.release = fm.first_release OR r.release = fm.latest_release)
  JOIN clean_crime_r c ON c.delivery_id = r.delivery_id
  WHERE c.reject_reason IS NULL AND c.crime_id IS NOT NULL GROUP BY ALL),
f AS (SELECT * FROM side WHERE is_first), l AS (SELECT * FROM side WHERE NOT is_first),
pairs AS (
  SELECT coalesce(f.force_name, l.force_name) AS force_name, coalesce(f.month, l.month) AS month,
    f.occ AS o1, l.occ AS o2, f.outcome AS c1, l.outcome AS c2
  FROM f FULL JOIN l ON f.force_name = l.force_name AND f.month = l.month AND f.crime_id = l.crime_id)
SELECT fm.force_name, fm.month, CAST(fm.n_releases AS BIGINT) AS n_releases, fm.first_release, fm.latest_release,
  CAST(coalesce(count(p.o1), 0) AS BIGINT) AS first_ids, CAST(coalesce(count(p.o2), 0) AS BIGINT) AS latest_ids,
  CAST(count(*) FILTER (WHERE p.o1 IS NULL AND p.o2 IS NOT NULL) AS BIGINT) AS added,
  CAST(count(*) FILTER (WHERE p.o2 IS NULL AND p.o1 IS NOT NULL) AS BIGINT) AS dropped,
  CAST(count(*) FILTER (WHERE p.o1 = 1 AND p.o2 = 1 AND p.c1 IS DISTINCT FROM p.c2) AS BIGINT) AS outcome_changed
FROM fm LEFT JOIN pairs p ON p.force_name = fm.force_name AND p.month = fm.month
GROUP BY ALL
