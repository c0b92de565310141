WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
p AS (
  SELECT properties_id, geometry.coordinates[2] AS geometry_lat, geometry.coordinates[1] AS geometry_long,
         properties.point.lat AS point_lat,
         CASE WHEN regexp_full_match(properties.point.long, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(properties.point.long) AS DOUBLE) END AS point_long
  FROM cur
  WHERE geometry.coordinates IS NOT NULL AND len(geometry.coordinates) = 2 AND list_count(geometry.coordinates) = 2),
d AS (
  SELECT *, 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(point_lat) - radians(geometry_lat)) / 2), 2)
            + cos(radians(geometry_lat)) * cos(radians(point_lat)) * pow(sin((radians(point_long) - radians(geometry_long)) / 2), 2)))) AS distance_m
  FROM p WHERE point_lat IS NOT NULL AND point_long IS NOT NULL)
SELECT properties_id, distance_m, geometry_lat, geometry_long, point_lat, point_long FROM d WHERE distance_m > 1000
