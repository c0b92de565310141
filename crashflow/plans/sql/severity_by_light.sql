WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
c AS (
  SELECT properties.light AS light, properties.severity AS severity, count(*) AS accidents
  FROM cur GROUP BY ALL)
SELECT light, severity, accidents, accidents / sum(accidents) OVER (PARTITION BY light) AS share FROM c
