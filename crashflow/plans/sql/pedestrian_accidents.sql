WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
r AS (
  SELECT properties.region AS region,
         coalesce(len(list_filter(properties.participants, lambda p: p IS NOT NULL)), 0) AS outside,
         properties.dead_count AS dead
  FROM cur)
SELECT region, count(*) FILTER (WHERE outside > 0) AS accidents,
       sum(outside) AS persons,
       count(*) FILTER (WHERE outside > 0 AND dead > 0) AS fatal_accidents,
       count(*) FILTER (WHERE outside > 0) / count(*) AS share_of_region
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE outside > 0) > 0
