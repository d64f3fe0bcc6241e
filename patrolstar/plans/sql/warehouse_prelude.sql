-- The warehouse load written as plain SQL over the five landing tables
-- (deliveries, crime_records, stop_records, feed_payloads, outcome_rules).
-- It states the expected results of the Spark jobs for DuckDB; each query
-- file appends its final SELECT to these common table expressions.
WITH
hdr AS (
  SELECT delivery_id, feed, file_format, force_name, month, release, arrived_at, header,
         list_transform(header, lambda h: CASE
             WHEN regexp_replace(lower(trim(h)), '[ \-]+', '_', 'g') = 'removal_of_more_than_just_outer_clothing'
             THEN 'removal_of_more_than_outer_clothing'
             ELSE regexp_replace(lower(trim(h)), '[ \-]+', '_', 'g') END) AS norm
  FROM deliveries),
stage_crime AS (
  SELECT r.delivery_id,
    CASE WHEN coalesce(list_contains(h.norm, 'crime_id'), true) THEN r.crime_id END AS crime_id,
    CASE WHEN coalesce(list_contains(h.norm, 'month'), true) THEN r.month END AS month,
    CASE WHEN coalesce(list_contains(h.norm, 'reported_by'), true) THEN r.reported_by END AS reported_by,
    CASE WHEN coalesce(list_contains(h.norm, 'falls_within'), true) THEN r.falls_within END AS falls_within,
    CASE WHEN coalesce(list_contains(h.norm, 'longitude'), true) THEN r.longitude END AS longitude,
    CASE WHEN coalesce(list_contains(h.norm, 'latitude'), true) THEN r.latitude END AS latitude,
    CASE WHEN coalesce(list_contains(h.norm, 'location'), true) THEN r.location END AS location,
    CASE WHEN coalesce(list_contains(h.norm, 'lsoa_code'), true) THEN r.lsoa_code END AS lsoa_code,
    CASE WHEN coalesce(list_contains(h.norm, 'lsoa_name'), true) THEN r.lsoa_name END AS lsoa_name,
    CASE WHEN coalesce(list_contains(h.norm, 'crime_type'), true) THEN r.crime_type END AS crime_type,
    CASE WHEN coalesce(list_contains(h.norm, 'last_outcome_category'), true) THEN r.last_outcome_category END AS last_outcome_category,
    CASE WHEN coalesce(list_contains(h.norm, 'context'), true) THEN r.context END AS context,
    h.force_name AS delivery_force, h.month AS delivery_month, h.release, h.arrived_at
  FROM crime_records r JOIN hdr h ON r.delivery_id = h.delivery_id
  WHERE h.feed = 'crime' AND h.file_format = 'csv'),
stage_stops AS (
  SELECT r.delivery_id,
    CASE WHEN coalesce(list_contains(h.norm, 'type'), true) THEN r.type END AS type,
    CASE WHEN coalesce(list_contains(h.norm, 'date'), true) THEN r.date END AS date,
    CASE WHEN coalesce(list_contains(h.norm, 'part_of_a_policing_operation'), true) THEN r.part_of_a_policing_operation END AS part_of_a_policing_operation,
    CASE WHEN coalesce(list_contains(h.norm, 'policing_operation'), true) THEN r.policing_operation END AS policing_operation,
    CASE WHEN coalesce(list_contains(h.norm, 'latitude'), true) THEN r.latitude END AS latitude,
    CASE WHEN coalesce(list_contains(h.norm, 'longitude'), true) THEN r.longitude END AS longitude,
    CASE WHEN coalesce(list_contains(h.norm, 'gender'), true) THEN r.gender END AS gender,
    CASE WHEN coalesce(list_contains(h.norm, 'age_range'), true) THEN r.age_range END AS age_range,
    CASE WHEN coalesce(list_contains(h.norm, 'self_defined_ethnicity'), true) THEN r.self_defined_ethnicity END AS self_defined_ethnicity,
    CASE WHEN coalesce(list_contains(h.norm, 'officer_defined_ethnicity'), true) THEN r.officer_defined_ethnicity END AS officer_defined_ethnicity,
    CASE WHEN coalesce(list_contains(h.norm, 'legislation'), true) THEN r.legislation END AS legislation,
    CASE WHEN coalesce(list_contains(h.norm, 'object_of_search'), true) THEN r.object_of_search END AS object_of_search,
    CASE WHEN coalesce(list_contains(h.norm, 'outcome'), true) THEN r.outcome END AS outcome,
    CASE WHEN coalesce(list_contains(h.norm, 'outcome_linked_to_object_of_search'), true) THEN r.outcome_linked_to_object_of_search END AS outcome_linked_to_object_of_search,
    CASE WHEN coalesce(list_contains(h.norm, 'removal_of_more_than_outer_clothing'), true) THEN r.removal_of_more_than_outer_clothing END AS removal_of_more_than_outer_clothing,
    h.force_name AS delivery_force, h.month AS delivery_month, h.release, h.arrived_at
  FROM stop_records r JOIN hdr h ON r.delivery_id = h.delivery_id
  WHERE h.feed = 'stops' AND h.file_format = 'csv'),
page AS (
  SELECT p.payload_id, p.delivery_id, p.body, d.feed, d.force_name AS delivery_force,
         d.month AS delivery_month, d.release, d.arrived_at,
         coalesce(json_valid(p.body) AND json_type(p.body) = 'ARRAY', false) AS valid
  FROM feed_payloads p JOIN deliveries d ON p.delivery_id = d.delivery_id),
crime_pages AS (
  SELECT *, from_json(body, '[{"persistent_id":"VARCHAR","month":"VARCHAR","category":"VARCHAR","position":{"lat":"VARCHAR","lng":"VARCHAR","place":"VARCHAR"},"area":{"code":"VARCHAR","name":"VARCHAR"},"outcome":{"category":"VARCHAR"},"context":"VARCHAR"}]') AS recs
  FROM page WHERE feed = 'crime' AND valid),
api_crime AS (
  SELECT payload_id, CAST(record_no AS INTEGER) AS record_no, delivery_id,
    r.persistent_id AS crime_id, r.month AS month, CAST(NULL AS VARCHAR) AS reported_by,
    CAST(NULL AS VARCHAR) AS falls_within, r.position.lng AS longitude, r.position.lat AS latitude,
    r.position.place AS location, r.area.code AS lsoa_code, r.area.name AS lsoa_name,
    r.category AS crime_type, r.outcome.category AS last_outcome_category, r.context AS context,
    delivery_force, delivery_month, release, arrived_at
  FROM (SELECT *, generate_subscripts(recs, 1) AS record_no, unnest(recs) AS r FROM crime_pages)),
stop_pages AS (
  SELECT *, from_json(body, '[{"kind":"VARCHAR","when":"VARCHAR","operation":{"involved":"VARCHAR","name":"VARCHAR"},"position":{"lat":"VARCHAR","lng":"VARCHAR"},"person":{"gender":"VARCHAR","age_range":"VARCHAR","ethnicity_self":"VARCHAR","ethnicity_officer":"VARCHAR"},"legislation":"VARCHAR","object_of_search":"VARCHAR","outcome":{"label":"VARCHAR","linked_to_object":"VARCHAR"},"outer_clothing_removed":"VARCHAR"}]') AS recs
  FROM page WHERE feed = 'stops' AND valid),
api_stops AS (
  SELECT payload_id, CAST(record_no AS INTEGER) AS record_no, delivery_id,
    r.kind AS type, r."when" AS date,
    CASE lower(r.operation.involved) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE r.operation.involved END AS part_of_a_policing_operation,
    r.operation.name AS policing_operation, r.position.lat AS latitude, r.position.lng AS longitude,
    r.person.gender AS gender, r.person.age_range AS age_range,
    r.person.ethnicity_self AS self_defined_ethnicity, r.person.ethnicity_officer AS officer_defined_ethnicity,
    r.legislation AS legislation, r.object_of_search AS object_of_search, r.outcome.label AS outcome,
    CASE lower(r.outcome.linked_to_object) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE r.outcome.linked_to_object END AS outcome_linked_to_object_of_search,
    CASE lower(r.outer_clothing_removed) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE r.outer_clothing_removed END AS removal_of_more_than_outer_clothing,
    delivery_force, delivery_month, release, arrived_at
  FROM (SELECT *, generate_subscripts(recs, 1) AS record_no, unnest(recs) AS r FROM stop_pages)),
bad_pages AS (
  SELECT feed, delivery_id, payload_id, body FROM page WHERE NOT valid),
crime_src AS (
  SELECT * EXCLUDE (arrived_at), CAST(NULL AS BIGINT) AS payload_id FROM stage_crime
  UNION ALL BY NAME
  SELECT * EXCLUDE (arrived_at, record_no) FROM api_crime),
crime_trim AS (
  SELECT delivery_id, payload_id, delivery_month, release,
    to_json(struct_pack("crime_id" := "crime_id", "month" := "month", "reported_by" := "reported_by", "falls_within" := "falls_within", "longitude" := "longitude", "latitude" := "latitude", "location" := "location", "lsoa_code" := "lsoa_code", "lsoa_name" := "lsoa_name", "crime_type" := "crime_type", "last_outcome_category" := "last_outcome_category", "context" := "context")) AS raw,
    nullif(trim(crime_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS crime_id,
    nullif(trim(month, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS month,
    nullif(trim(reported_by, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reported_by,
    nullif(trim(falls_within, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS falls_within,
    nullif(trim(longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS longitude,
    nullif(trim(latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS latitude,
    nullif(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS location,
    nullif(trim(lsoa_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS lsoa_code,
    nullif(trim(lsoa_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS lsoa_name,
    nullif(trim(crime_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS crime_type,
    nullif(trim(last_outcome_category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS last_outcome_category,
    nullif(trim(context, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS context,
    nullif(trim(delivery_force, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS delivery_force
  FROM crime_src),
crime_typed AS (
  SELECT *,
    coalesce(regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
      AND try_cast(latitude AS DECIMAL(38,18)) BETWEEN -90 AND 90
      AND try_cast(longitude AS DECIMAL(38,18)) BETWEEN -180 AND 180, false) AS coords_ok
  FROM crime_trim),
clean_crime AS (
  SELECT delivery_id, crime_id,
    CASE WHEN regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN try_cast(month || '-01' AS DATE) END AS month,
    reported_by, falls_within, coalesce(falls_within, reported_by, delivery_force) AS force_name,
    CASE WHEN coords_ok THEN CAST(CAST(longitude AS DECIMAL(38,18)) AS DECIMAL(9,6)) END AS longitude,
    CASE WHEN coords_ok THEN CAST(CAST(latitude AS DECIMAL(38,18)) AS DECIMAL(9,6)) END AS latitude,
    location, lsoa_code, lsoa_name, crime_type, last_outcome_category, context,
    delivery_force, delivery_month, release, payload_id, raw
  FROM crime_typed),
clean_crime_r AS (
  SELECT *, CASE WHEN month IS NULL THEN 'bad_month' WHEN force_name IS NULL THEN 'no_force'
                 WHEN crime_type IS NULL THEN 'no_crime_type' END AS reject_reason
  FROM clean_crime),
stop_src AS (
  SELECT * EXCLUDE (arrived_at), CAST(NULL AS BIGINT) AS payload_id FROM stage_stops
  UNION ALL BY NAME
  SELECT * EXCLUDE (arrived_at, record_no) FROM api_stops),
stop_trim AS (
  SELECT delivery_id, payload_id, delivery_month, release,
    to_json(struct_pack("type" := "type", "date" := "date", "part_of_a_policing_operation" := "part_of_a_policing_operation", "policing_operation" := "policing_operation", "latitude" := "latitude", "longitude" := "longitude", "gender" := "gender", "age_range" := "age_range", "self_defined_ethnicity" := "self_defined_ethnicity", "officer_defined_ethnicity" := "officer_defined_ethnicity", "legislation" := "legislation", "object_of_search" := "object_of_search", "outcome" := "outcome", "outcome_linked_to_object_of_search" := "outcome_linked_to_object_of_search", "removal_of_more_than_outer_clothing" := "removal_of_more_than_outer_clothing")) AS raw,
    nullif(trim(type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS type,
    nullif(trim(date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS date,
    nullif(trim(part_of_a_policing_operation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS part_of_a_policing_operation,
    nullif(trim(policing_operation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS policing_operation,
    nullif(trim(latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS latitude,
    nullif(trim(longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS longitude,
    nullif(trim(gender, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS gender,
    nullif(trim(age_range, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS age_range,
    nullif(trim(self_defined_ethnicity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS self_defined_ethnicity,
    nullif(trim(officer_defined_ethnicity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS officer_defined_ethnicity,
    nullif(trim(legislation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS legislation,
    nullif(trim(object_of_search, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS object_of_search,
    nullif(trim(outcome, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS outcome,
    nullif(trim(outcome_linked_to_object_of_search, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS outcome_linked_to_object_of_search,
    nullif(trim(removal_of_more_than_outer_clothing, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS removal_of_more_than_outer_clothing,
    nullif(trim(delivery_force, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS delivery_force
  FROM stop_src),
stop_typed AS (
  SELECT *,
    coalesce(regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
      AND try_cast(latitude AS DECIMAL(38,18)) BETWEEN -90 AND 90
      AND try_cast(longitude AS DECIMAL(38,18)) BETWEEN -180 AND 180, false) AS coords_ok
  FROM stop_trim),
clean_stops AS (
  SELECT delivery_id, type,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP) END AS date,
    CASE lower(part_of_a_policing_operation) WHEN 'true' THEN true WHEN 'false' THEN false END AS part_of_a_policing_operation,
    policing_operation,
    CASE WHEN coords_ok THEN CAST(CAST(latitude AS DECIMAL(38,18)) AS DECIMAL(9,6)) END AS latitude,
    CASE WHEN coords_ok THEN CAST(CAST(longitude AS DECIMAL(38,18)) AS DECIMAL(9,6)) END AS longitude,
    gender, age_range, self_defined_ethnicity, officer_defined_ethnicity, legislation, object_of_search, outcome,
    CASE lower(outcome_linked_to_object_of_search) WHEN 'true' THEN true WHEN 'false' THEN false END AS outcome_linked_to_object_of_search,
    CASE lower(removal_of_more_than_outer_clothing) WHEN 'true' THEN true WHEN 'false' THEN false END AS removal_of_more_than_outer_clothing,
    delivery_force AS force_name, delivery_month, release, payload_id, raw
  FROM stop_typed),
clean_stops_r AS (
  SELECT *, CASE WHEN date IS NULL THEN 'bad_date' WHEN force_name IS NULL THEN 'no_force' END AS reject_reason
  FROM clean_stops),
current_deliveries AS (
  SELECT feed, force_name, month, max(release) AS release,
         min(delivery_id) FILTER (WHERE is_top) AS delivery_id,
         count(*) AS n_received, count(DISTINCT release) AS n_releases, min(arrived_at) AS first_arrival
  FROM (SELECT *, release = max(release) OVER (PARTITION BY feed, force_name, month) AS is_top FROM deliveries)
  GROUP BY feed, force_name, month),
current_crime_rows AS (
  SELECT c.* EXCLUDE (reject_reason, payload_id, raw),
    md5(concat_ws(chr(31), coalesce(c.crime_id, ''), coalesce(strftime(c.month, '%Y-%m-%d'), ''),
      coalesce(c.reported_by, ''), coalesce(c.falls_within, ''), coalesce(CAST(c.longitude AS VARCHAR), ''),
      coalesce(CAST(c.latitude AS VARCHAR), ''), coalesce(c.location, ''), coalesce(c.lsoa_code, ''),
      coalesce(c.lsoa_name, ''), coalesce(c.crime_type, ''), coalesce(c.last_outcome_category, ''),
      coalesce(c.context, ''), coalesce(c.force_name, ''))) AS fp
  FROM clean_crime_r c
  WHERE c.reject_reason IS NULL
    AND c.delivery_id IN (SELECT delivery_id FROM current_deliveries WHERE feed = 'crime')),
latest_crimes AS (
  SELECT * EXCLUDE (fp, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY fp, delivery_id) AS rn
    FROM current_crime_rows WHERE crime_id IS NOT NULL) WHERE rn = 1
  UNION ALL BY NAME
  SELECT * EXCLUDE (fp, crime_id),
    fp || '-' || CAST(row_number() OVER (PARTITION BY fp ORDER BY delivery_id) AS VARCHAR) AS crime_id
  FROM current_crime_rows WHERE crime_id IS NULL),
current_stop_rows AS (
  SELECT s.* EXCLUDE (reject_reason, payload_id, raw),
    md5(concat_ws(chr(31), coalesce(s.type, ''), coalesce(strftime(s.date, '%Y-%m-%d %H:%M:%S'), ''),
      coalesce(CAST(s.part_of_a_policing_operation AS VARCHAR), ''), coalesce(s.policing_operation, ''),
      coalesce(CAST(s.latitude AS VARCHAR), ''), coalesce(CAST(s.longitude AS VARCHAR), ''),
      coalesce(s.gender, ''), coalesce(s.age_range, ''), coalesce(s.self_defined_ethnicity, ''),
      coalesce(s.officer_defined_ethnicity, ''), coalesce(s.legislation, ''), coalesce(s.object_of_search, ''),
      coalesce(s.outcome, ''), coalesce(CAST(s.outcome_linked_to_object_of_search AS VARCHAR), ''),
      coalesce(CAST(s.removal_of_more_than_outer_clothing AS VARCHAR), ''), coalesce(s.force_name, ''))) AS fp
  FROM clean_stops_r s
  WHERE s.reject_reason IS NULL
    AND s.delivery_id IN (SELECT delivery_id FROM current_deliveries WHERE feed = 'stops')),
current_stops AS (
  SELECT * EXCLUDE (fp),
    fp || '-' || CAST(row_number() OVER (PARTITION BY fp ORDER BY delivery_id) AS VARCHAR) AS stop_id
  FROM current_stop_rows),
crime_points AS (
  SELECT DISTINCT lsoa_code, lsoa_name, latitude, longitude FROM latest_crimes
  WHERE lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
stop_coords AS (
  SELECT DISTINCT latitude, longitude FROM current_stops WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
coord_pairs AS (
  SELECT q.latitude, q.longitude, p.lsoa_code, p.lsoa_name,
    2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin((radians(CAST(p.latitude AS DOUBLE)) - radians(CAST(q.latitude AS DOUBLE))) / 2), 2)
      + cos(radians(CAST(q.latitude AS DOUBLE))) * cos(radians(CAST(p.latitude AS DOUBLE)))
        * pow(sin((radians(CAST(p.longitude AS DOUBLE)) - radians(CAST(q.longitude AS DOUBLE))) / 2), 2)))) AS distance_m
  FROM stop_coords q JOIN crime_points p
    ON abs(CAST(p.latitude AS DOUBLE) - CAST(q.latitude AS DOUBLE)) <= 0.003),
stop_areas AS (
  SELECT latitude, longitude, lsoa_code, lsoa_name, distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                                 ORDER BY round(distance_m * 1000), lsoa_code, lsoa_name, distance_m) AS rn
    FROM coord_pairs WHERE round(distance_m * 1000) <= 250000) WHERE rn = 1),
stop_lsoa AS (
  SELECT s.stop_id, a.lsoa_code, a.lsoa_name, a.distance_m
  FROM current_stops s LEFT JOIN stop_areas a ON s.latitude = a.latitude AND s.longitude = a.longitude),
loc_members AS (
  SELECT DISTINCT lsoa_code, lsoa_name, location AS location_description, latitude, longitude FROM latest_crimes
  UNION
  SELECT a.lsoa_code, a.lsoa_name, CAST(NULL AS VARCHAR), s.latitude, s.longitude
  FROM (SELECT DISTINCT latitude, longitude FROM current_stops) s
  LEFT JOIN stop_areas a ON s.latitude = a.latitude AND s.longitude = a.longitude),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY lsoa_code NULLS FIRST, lsoa_name NULLS FIRST,
           location_description NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS INTEGER) AS location_key, *
  FROM loc_members),
month_span AS (
  SELECT min(m) AS lo, max(m) AS hi FROM (
    SELECT month AS m FROM latest_crimes UNION ALL SELECT CAST(date_trunc('month', date) AS DATE) FROM current_stops)),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name
  FROM (SELECT unnest(generate_series(lo, last_day(hi), INTERVAL 1 DAY)) AS d FROM month_span WHERE lo IS NOT NULL)),
dim_police_force AS (
  SELECT CAST(row_number() OVER (ORDER BY force_name NULLS FIRST) AS INTEGER) AS police_force_key, force_name
  FROM (SELECT force_name FROM latest_crimes UNION SELECT force_name FROM current_stops)),
dim_crime_type AS (
  SELECT CAST(row_number() OVER (ORDER BY crime_type_name NULLS FIRST) AS INTEGER) AS crime_type_key, crime_type_name
  FROM (SELECT DISTINCT crime_type AS crime_type_name FROM latest_crimes)),
crime_rules AS (SELECT DISTINCT outcome_name, flag FROM outcome_rules WHERE feed = 'crime'),
stop_rules AS (SELECT DISTINCT outcome_name, flag FROM outcome_rules WHERE feed = 'stops'),
dim_crime_outcome AS (
  SELECT CAST(row_number() OVER (ORDER BY o.outcome_name NULLS FIRST) AS INTEGER) AS crime_outcome_key,
         o.outcome_name, r.flag AS is_resolved
  FROM (SELECT DISTINCT last_outcome_category AS outcome_name FROM latest_crimes) o
  LEFT JOIN crime_rules r ON o.outcome_name = r.outcome_name),
dim_search_outcome AS (
  SELECT CAST(row_number() OVER (ORDER BY o.outcome_name NULLS FIRST) AS INTEGER) AS search_outcome_key,
         o.outcome_name, r.flag AS is_successful
  FROM (SELECT DISTINCT outcome AS outcome_name FROM current_stops) o
  LEFT JOIN stop_rules r ON o.outcome_name = r.outcome_name),
dim_demographics AS (
  SELECT CAST(row_number() OVER (ORDER BY gender NULLS FIRST, age_range NULLS FIRST,
           ethnicity_self_defined NULLS FIRST, ethnicity_officer_defined NULLS FIRST) AS INTEGER) AS demographics_key, *
  FROM (SELECT DISTINCT gender, age_range, self_defined_ethnicity AS ethnicity_self_defined,
               officer_defined_ethnicity AS ethnicity_officer_defined FROM current_stops
        WHERE NOT (gender IS NULL AND age_range IS NULL AND self_defined_ethnicity IS NULL AND officer_defined_ethnicity IS NULL))),
dim_search_detail AS (
  SELECT CAST(row_number() OVER (ORDER BY search_type NULLS FIRST, legislation_used NULLS FIRST,
           object_of_search NULLS FIRST) AS INTEGER) AS search_detail_key, *
  FROM (SELECT DISTINCT type AS search_type, legislation AS legislation_used, object_of_search FROM current_stops)),
fact_crime_incident AS (
  SELECT c.crime_id, CAST(strftime(c.month, '%Y%m%d') AS INTEGER) AS date_key, l.location_key,
         f.police_force_key, t.crime_type_key, o.crime_outcome_key, 1 AS incident_count
  FROM latest_crimes c
  LEFT JOIN dim_location l ON c.lsoa_code IS NOT DISTINCT FROM l.lsoa_code AND c.lsoa_name IS NOT DISTINCT FROM l.lsoa_name
    AND c.location IS NOT DISTINCT FROM l.location_description AND c.latitude IS NOT DISTINCT FROM l.latitude
    AND c.longitude IS NOT DISTINCT FROM l.longitude
  LEFT JOIN dim_police_force f ON c.force_name = f.force_name
  LEFT JOIN dim_crime_type t ON c.crime_type = t.crime_type_name
  LEFT JOIN dim_crime_outcome o ON c.last_outcome_category IS NOT DISTINCT FROM o.outcome_name),
fact_stop_search AS (
  SELECT s.stop_id, CAST(strftime(s.date, '%Y%m%d') AS INTEGER) AS date_key, l.location_key,
         f.police_force_key, d.demographics_key, o.search_outcome_key, x.search_detail_key,
         1 AS stop_count, s.outcome_linked_to_object_of_search AS is_linked_to_object
  FROM current_stops s
  LEFT JOIN stop_areas a ON s.latitude = a.latitude AND s.longitude = a.longitude
  LEFT JOIN dim_location l ON a.lsoa_code IS NOT DISTINCT FROM l.lsoa_code AND a.lsoa_name IS NOT DISTINCT FROM l.lsoa_name
    AND l.location_description IS NULL AND s.latitude IS NOT DISTINCT FROM l.latitude
    AND s.longitude IS NOT DISTINCT FROM l.longitude
  LEFT JOIN dim_police_force f ON s.force_name = f.force_name
  LEFT JOIN dim_demographics d ON s.gender IS NOT DISTINCT FROM d.gender AND s.age_range IS NOT DISTINCT FROM d.age_range
    AND s.self_defined_ethnicity IS NOT DISTINCT FROM d.ethnicity_self_defined
    AND s.officer_defined_ethnicity IS NOT DISTINCT FROM d.ethnicity_officer_defined
  LEFT JOIN dim_search_outcome o ON s.outcome IS NOT DISTINCT FROM o.outcome_name
  LEFT JOIN dim_search_detail x ON s.type IS NOT DISTINCT FROM x.search_type
    AND s.legislation IS NOT DISTINCT FROM x.legislation_used AND s.object_of_search IS NOT DISTINCT FROM x.object_of_search)
