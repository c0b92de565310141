WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
ods AS (
  SELECT properties, properties.vehicles[1] AS v0, properties.vehicles[1].participants[1] AS o0
  FROM cur
  WHERE type IS NOT NULL AND geometry.type IS NOT NULL AND geometry.coordinates IS NOT NULL
    AND properties.tags IS NOT NULL AND properties.light IS NOT NULL
    AND properties.point.lat IS NOT NULL AND NOT isnan(properties.point.lat)
    AND properties.point.long IS NOT NULL AND NOT isnan(CAST(properties.point.long AS DOUBLE))
    AND properties.nearby IS NOT NULL AND properties.region IS NOT NULL AND properties.scheme IS NOT NULL
    AND properties.address IS NOT NULL AND properties.weather IS NOT NULL AND properties.category IS NOT NULL
    AND properties.datetime IS NOT NULL AND properties.severity IS NOT NULL AND properties.dead_count IS NOT NULL
    AND properties.injured_count IS NOT NULL AND properties.parent_region IS NOT NULL
    AND properties.road_conditions IS NOT NULL AND properties.participants_count IS NOT NULL
    AND properties.participant_categories IS NOT NULL)
SELECT properties.light AS properties_light, properties.region AS properties_region,
       CASE WHEN properties.weather IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(properties.weather, lambda x: CASE WHEN x IS NULL THEN 'NULL' WHEN regexp_matches(x, '^$|^[nN][uU][lL][lL]$|[\s,{}"\\\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS properties_weather,
       properties.category AS properties_category, properties.severity AS properties_severity,
       CASE WHEN properties.road_conditions IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(properties.road_conditions, lambda x: CASE WHEN x IS NULL THEN 'NULL' WHEN regexp_matches(x, '^$|^[nN][uU][lL][lL]$|[\s,{}"\\\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS properties_road_conditions,
       v0.brand AS brand, v0.color AS color, v0.model AS model, v0.category AS category, o0.gender AS gender,
       v0.year AS year_car, o0.years_of_driving_experience AS years_of_driving_experience,
       properties.participants_count AS properties_participants_count
FROM ods
