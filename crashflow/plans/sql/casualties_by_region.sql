WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT properties.parent_region AS parent_region, properties.region AS region,
       count(*) AS accidents,
       coalesce(sum(properties.injured_count), 0) AS injured,
       coalesce(sum(properties.dead_count), 0) AS dead,
       count(*) FILTER (WHERE properties.dead_count > 0) AS fatal_accidents
FROM cur GROUP BY ALL
