WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT n AS nearby, count(*) AS accidents, avg(CASE WHEN dead > 0 THEN 1.0 ELSE 0.0 END) AS fatal_share
FROM (SELECT unnest(list_distinct(properties.nearby)) AS n, properties.dead_count AS dead FROM cur)
WHERE n IS NOT NULL GROUP BY ALL
