WITH d AS (
  SELECT properties.id AS id, min(feed_time) AS first_feed_time, count(*) AS deliveries,
         count(DISTINCT md5(CAST(struct_pack(f := feed_file, t := feed_time, y := type, g := geometry, p := properties) AS VARCHAR))) AS versions
  FROM accident_features WHERE properties.id IS NOT NULL GROUP BY 1),
cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1)
SELECT cur.properties_id, cur.feed_file, cur.feed_time, d.first_feed_time, d.versions, d.deliveries,
       properties.severity AS severity, properties.dead_count AS dead_count, properties.injured_count AS injured_count
FROM cur JOIN d ON d.id = cur.properties_id
