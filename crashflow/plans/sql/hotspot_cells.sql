WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
p AS (
  SELECT properties.point.lat AS lat,
         CASE WHEN regexp_full_match(properties.point.long, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(properties.point.long) AS DOUBLE) END AS lon,
         properties.injured_count AS injured, properties.dead_count AS dead
  FROM cur)
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_long,
       count(*) AS accidents, sum(injured) AS injured, sum(dead) AS dead,
       count(*) FILTER (WHERE dead > 0) AS fatal_accidents
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
