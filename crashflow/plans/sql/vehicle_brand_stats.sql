WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
v AS (SELECT properties_id, properties.dead_count AS dead, year(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M'))) AS y,
             unnest(list_filter(properties.vehicles, lambda v: v IS NOT NULL)) AS v FROM cur),
a AS (SELECT properties_id, dead, v.brand AS brand, CASE WHEN y - v.year >= 0 THEN y - v.year END AS age FROM v)
SELECT brand, count(*) AS vehicles, count(DISTINCT properties_id) AS accidents, avg(age) AS mean_age,
       count(*) FILTER (WHERE dead > 0) AS fatal_vehicles
FROM a GROUP BY ALL
