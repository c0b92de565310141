WITH r AS (
  SELECT properties.id AS id, feed_file, feed_time, properties AS p
  FROM accident_features WHERE properties.id IS NOT NULL),
pf AS (
  SELECT id, feed_file, min(feed_time) AS feed_time, any_value(p) AS p, count(DISTINCT md5(CAST(p AS VARCHAR))) AS versions
  FROM r GROUP BY id, feed_file),
l AS (
  SELECT *, lag(feed_file) OVER w AS prev_feed_file, lag(p) OVER w AS prev
  FROM pf WINDOW w AS (PARTITION BY id ORDER BY feed_time, feed_file))
SELECT id AS properties_id, feed_file, feed_time, prev_feed_file,
       prev.severity AS severity_before, p.severity AS severity_after,
       prev.dead_count AS dead_before, p.dead_count AS dead_after,
       prev.injured_count AS injured_before, p.injured_count AS injured_after
FROM l WHERE prev_feed_file IS NOT NULL AND md5(CAST(p AS VARCHAR)) <> md5(CAST(prev AS VARCHAR))
