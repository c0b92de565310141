WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
v AS (SELECT properties.severity AS severity, properties.dead_count AS dead,
             unnest(list_filter(properties.vehicles, lambda v: v IS NOT NULL)) AS v FROM cur)
SELECT v.category AS vehicle_class, count(*) AS vehicles,
       count(*) FILTER (WHERE severity = 'Лёгкий вред') AS light,
       count(*) FILTER (WHERE severity = 'Тяжёлый вред') AS severe,
       count(*) FILTER (WHERE severity = 'С погибшими') AS fatal,
       avg(CASE WHEN dead > 0 THEN 1.0 ELSE 0.0 END) AS fatal_share
FROM v GROUP BY ALL
