WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
r AS (
  SELECT strftime(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')), '%Y-%m') AS month, properties.region AS region, properties.category AS category,
         properties.severity AS severity, properties.injured_count AS injured, properties.dead_count AS dead
  FROM cur)
SELECT CASE grouping(month, region, category, severity)
         WHEN 7 THEN 'month' WHEN 3 THEN 'month_region' WHEN 5 THEN 'month_category'
         WHEN 6 THEN 'month_severity' WHEN 15 THEN 'total' END AS level,
       month, region, category, severity, count(*) AS accidents,
       coalesce(sum(injured), 0) AS injured, coalesce(sum(dead), 0) AS dead
FROM r
GROUP BY GROUPING SETS ((month), (month, region), (month, category), (month, severity), ())
