WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
w AS (
  SELECT CASE WHEN properties.weather IS NULL OR len(properties.weather) = 0 THEN [NULL::VARCHAR]
              ELSE list_distinct(properties.weather) END AS conditions,
         properties.severity AS severity, properties.dead_count AS dead
  FROM cur)
SELECT c AS weather, severity, count(*) AS accidents, count(*) FILTER (WHERE dead > 0) AS fatal
FROM (SELECT unnest(conditions) AS c, severity, dead FROM w) GROUP BY ALL
