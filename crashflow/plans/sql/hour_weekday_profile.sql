WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
t AS (SELECT coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) AS ts, properties.injured_count AS injured, properties.dead_count AS dead FROM cur)
SELECT isodow(ts) AS weekday, hour(ts) AS hour, count(*) AS accidents,
       coalesce(sum(injured), 0) AS injured, coalesce(sum(dead), 0) AS dead
FROM t WHERE ts IS NOT NULL GROUP BY ALL
