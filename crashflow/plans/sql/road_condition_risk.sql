WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
w AS (
  SELECT CASE WHEN properties.road_conditions IS NULL OR len(properties.road_conditions) = 0 THEN [NULL::VARCHAR]
              ELSE list_distinct(properties.road_conditions) END AS conditions,
         properties.dead_count AS dead, properties.injured_count AS injured
  FROM cur)
SELECT c AS road_condition, count(*) AS accidents,
       avg(CASE WHEN dead > 0 THEN 1.0 ELSE 0.0 END) AS fatal_share, avg(injured) AS mean_injured
FROM (SELECT unnest(conditions) AS c, dead, injured FROM w) GROUP BY ALL
