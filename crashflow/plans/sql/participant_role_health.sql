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
  FROM cur)
SELECT in_vehicle, p.role AS role, p.health_status AS health_status, count(*) AS persons
FROM people WHERE p IS NOT NULL GROUP BY ALL
