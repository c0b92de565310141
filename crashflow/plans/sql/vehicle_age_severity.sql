WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
v AS (SELECT properties.severity AS severity, year(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M'))) AS y,
             unnest(list_filter(properties.vehicles, lambda v: v IS NOT NULL)) AS v FROM cur),
a AS (SELECT severity, CASE WHEN y - v.year >= 0 THEN y - v.year END AS age FROM v)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 5 THEN '0-4' WHEN age < 10 THEN '5-9'
            WHEN age < 15 THEN '10-14' WHEN age < 20 THEN '15-19' ELSE '20+' END AS age_band,
       severity, count(*) AS vehicles
FROM a GROUP BY ALL
