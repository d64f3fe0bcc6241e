SELECT lsoa_code, CAST(count(DISTINCT lsoa_name) AS BIGINT) AS n_names, list_sort(list_distinct(list(lsoa_name))) AS names,
  min(release) AS first_release, max(release) AS latest_release
FROM clean_crime_r
WHERE reject_reason IS NULL AND lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL
GROUP BY lsoa_code
HAVING count(DISTINCT lsoa_name) > 1
