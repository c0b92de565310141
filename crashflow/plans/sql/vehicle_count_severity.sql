WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT CASE WHEN properties.vehicles IS NULL THEN NULL
            ELSE len(list_filter(properties.vehicles, lambda v: v IS NOT NULL)) END AS vehicles,
       properties.severity AS severity, count(*) AS accidents, sum(properties.injured_count) AS injured
FROM cur GROUP BY ALL
