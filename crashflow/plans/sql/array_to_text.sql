WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT properties_id, CASE WHEN properties.weather IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(properties.weather, lambda x: CASE WHEN x IS NULL THEN 'NULL' WHEN regexp_matches(x, '^$|^[nN][uU][lL][lL]$|[\s,{}"\\\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS weather_text, CASE WHEN properties.road_conditions IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(properties.road_conditions, lambda x: CASE WHEN x IS NULL THEN 'NULL' WHEN regexp_matches(x, '^$|^[nN][uU][lL][lL]$|[\s,{}"\\\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS road_conditions_text
FROM cur
