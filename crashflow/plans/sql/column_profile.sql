WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT 'type' AS column_name, 1 AS position, 'string' AS data_type, count(*) AS rows, count(type) AS non_null FROM cur
UNION ALL
SELECT 'geometry_type' AS column_name, 2 AS position, 'string' AS data_type, count(*) AS rows, count(geometry.type) AS non_null FROM cur
UNION ALL
SELECT 'geometry_coordinates' AS column_name, 3 AS position, 'array<double>' AS data_type, count(*) AS rows, count(geometry.coordinates) AS non_null FROM cur
UNION ALL
SELECT 'properties_id' AS column_name, 4 AS position, 'bigint' AS data_type, count(*) AS rows, count(properties.id) AS non_null FROM cur
UNION ALL
SELECT 'properties_tags' AS column_name, 5 AS position, 'array<string>' AS data_type, count(*) AS rows, count(properties.tags) AS non_null FROM cur
UNION ALL
SELECT 'properties_light' AS column_name, 6 AS position, 'string' AS data_type, count(*) AS rows, count(properties.light) AS non_null FROM cur
UNION ALL
SELECT 'properties_point_lat' AS column_name, 7 AS position, 'double' AS data_type, count(*) AS rows, count(properties.point.lat) AS non_null FROM cur
UNION ALL
SELECT 'properties_point_long' AS column_name, 8 AS position, 'double' AS data_type, count(*) AS rows, count(properties.point.long) AS non_null FROM cur
UNION ALL
SELECT 'properties_nearby' AS column_name, 9 AS position, 'array<string>' AS data_type, count(*) AS rows, count(properties.nearby) AS non_null FROM cur
UNION ALL
SELECT 'properties_region' AS column_name, 10 AS position, 'string' AS data_type, count(*) AS rows, count(properties.region) AS non_null FROM cur
UNION ALL
SELECT 'properties_scheme' AS column_name, 11 AS position, 'string' AS data_type, count(*) AS rows, count(properties.scheme) AS non_null FROM cur
UNION ALL
SELECT 'properties_address' AS column_name, 12 AS position, 'string' AS data_type, count(*) AS rows, count(properties.address) AS non_null FROM cur
UNION ALL
SELECT 'properties_weather' AS column_name, 13 AS position, 'array<string>' AS data_type, count(*) AS rows, count(properties.weather) AS non_null FROM cur
UNION ALL
SELECT 'properties_category' AS column_name, 14 AS position, 'string' AS data_type, count(*) AS rows, count(properties.category) AS non_null FROM cur
UNION ALL
SELECT 'properties_datetime' AS column_name, 15 AS position, 'string' AS data_type, count(*) AS rows, count(properties.datetime) AS non_null FROM cur
UNION ALL
SELECT 'properties_severity' AS column_name, 16 AS position, 'string' AS data_type, count(*) AS rows, count(properties.severity) AS non_null FROM cur
UNION ALL
SELECT 'properties_vehicles' AS column_name, 17 AS position, 'array<struct<year:bigint,brand:string,color:string,model:string,category:string,participants:array<struct<role:string,gender:string,violations:array<string>,health_status:string,years_of_driving_experience:bigint>>>>' AS data_type, count(*) AS rows, count(properties.vehicles) AS non_null FROM cur
UNION ALL
SELECT 'properties_dead_count' AS column_name, 18 AS position, 'bigint' AS data_type, count(*) AS rows, count(properties.dead_count) AS non_null FROM cur
UNION ALL
SELECT 'properties_participants' AS column_name, 19 AS position, 'array<struct<role:string,gender:string,violations:array<string>,health_status:string,years_of_driving_experience:bigint>>' AS data_type, count(*) AS rows, count(properties.participants) AS non_null FROM cur
UNION ALL
SELECT 'properties_injured_count' AS column_name, 20 AS position, 'bigint' AS data_type, count(*) AS rows, count(properties.injured_count) AS non_null FROM cur
UNION ALL
SELECT 'properties_parent_region' AS column_name, 21 AS position, 'string' AS data_type, count(*) AS rows, count(properties.parent_region) AS non_null FROM cur
UNION ALL
SELECT 'properties_road_conditions' AS column_name, 22 AS position, 'array<string>' AS data_type, count(*) AS rows, count(properties.road_conditions) AS non_null FROM cur
UNION ALL
SELECT 'properties_participants_count' AS column_name, 23 AS position, 'bigint' AS data_type, count(*) AS rows, count(properties.participants_count) AS non_null FROM cur
UNION ALL
SELECT 'properties_participant_categories' AS column_name, 24 AS position, 'array<string>' AS data_type, count(*) AS rows, count(properties.participant_categories) AS non_null FROM cur
