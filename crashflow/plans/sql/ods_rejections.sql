WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'geometry_type' AS column_name, count(*) FILTER (WHERE geometry.type IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'geometry_coordinates' AS column_name, count(*) FILTER (WHERE geometry.coordinates IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_id' AS column_name, count(*) FILTER (WHERE properties.id IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_tags' AS column_name, count(*) FILTER (WHERE properties.tags IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_light' AS column_name, count(*) FILTER (WHERE properties.light IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_point_lat' AS column_name, count(*) FILTER (WHERE properties.point.lat IS NULL OR isnan(properties.point.lat)) AS null_rows FROM cur
UNION ALL
SELECT 'properties_point_long' AS column_name, count(*) FILTER (WHERE properties.point.long IS NULL OR isnan(CAST(properties.point.long AS DOUBLE))) AS null_rows FROM cur
UNION ALL
SELECT 'properties_nearby' AS column_name, count(*) FILTER (WHERE properties.nearby IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_region' AS column_name, count(*) FILTER (WHERE properties.region IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_scheme' AS column_name, count(*) FILTER (WHERE properties.scheme IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_address' AS column_name, count(*) FILTER (WHERE properties.address IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_weather' AS column_name, count(*) FILTER (WHERE properties.weather IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_category' AS column_name, count(*) FILTER (WHERE properties.category IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_datetime' AS column_name, count(*) FILTER (WHERE properties.datetime IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_severity' AS column_name, count(*) FILTER (WHERE properties.severity IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_dead_count' AS column_name, count(*) FILTER (WHERE properties.dead_count IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_injured_count' AS column_name, count(*) FILTER (WHERE properties.injured_count IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_parent_region' AS column_name, count(*) FILTER (WHERE properties.parent_region IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_road_conditions' AS column_name, count(*) FILTER (WHERE properties.road_conditions IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_participants_count' AS column_name, count(*) FILTER (WHERE properties.participants_count IS NULL) AS null_rows FROM cur
UNION ALL
SELECT 'properties_participant_categories' AS column_name, count(*) FILTER (WHERE properties.participant_categories IS NULL) AS null_rows FROM cur
UNION ALL
SELECT '*' AS column_name, count(*) FILTER (WHERE (type IS NULL) OR (geometry.type IS NULL) OR (geometry.coordinates IS NULL) OR (properties.id IS NULL) OR (properties.tags IS NULL) OR (properties.light IS NULL) OR (properties.point.lat IS NULL OR isnan(properties.point.lat)) OR (properties.point.long IS NULL OR isnan(CAST(properties.point.long AS DOUBLE))) OR (properties.nearby IS NULL) OR (properties.region IS NULL) OR (properties.scheme IS NULL) OR (properties.address IS NULL) OR (properties.weather IS NULL) OR (properties.category IS NULL) OR (properties.datetime IS NULL) OR (properties.severity IS NULL) OR (properties.dead_count IS NULL) OR (properties.injured_count IS NULL) OR (properties.parent_region IS NULL) OR (properties.road_conditions IS NULL) OR (properties.participants_count IS NULL) OR (properties.participant_categories IS NULL)) AS null_rows FROM cur
