WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
r AS (
  SELECT properties.region AS region, count(*) AS accidents,
         count(*) FILTER (WHERE properties.dead_count > 0) AS fatal_accidents
  FROM cur WHERE properties.region IS NOT NULL GROUP BY ALL)
SELECT region, accidents, fatal_accidents, fatal_accidents / accidents AS fatal_share,
       rank() OVER (ORDER BY fatal_accidents / accidents DESC) AS rank
FROM r
