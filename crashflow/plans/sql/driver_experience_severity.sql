WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1), people AS (
  SELECT properties_id, properties.dead_count AS dead, properties.severity AS severity, properties.region AS region,
         true AS in_vehicle, unnest(flatten(list_transform(list_filter(properties.vehicles, lambda v: v IS NOT NULL),
                                                         lambda v: coalesce(v.participants, [])))) AS p
  FROM cur
  UNION ALL
  SELECT properties_id, properties.dead_count, properties.severity, properties.region, false, unnest(properties.participants)
  FROM cur),
d AS (SELECT p.years_of_driving_experience AS e, severity, p.violations AS v FROM people
      WHERE p IS NOT NULL AND in_vehicle AND p.role = 'Водитель')
SELECT CASE WHEN e IS NULL OR e < 0 THEN 'unknown' WHEN e <= 2 THEN '0-2' WHEN e <= 5 THEN '3-5'
            WHEN e <= 10 THEN '6-10' WHEN e <= 20 THEN '11-20' ELSE '21+' END AS experience_band,
       severity, count(*) AS drivers, count(*) FILTER (WHERE coalesce(len(v), 0) > 0) AS drivers_with_violations
FROM d GROUP BY ALL
