WITH r AS (
  SELECT properties.id AS id, feed_time, coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) AS happened
  FROM accident_features WHERE properties.id IS NOT NULL),
f AS (
  SELECT id, min(feed_time) AS first_feed_time FROM r GROUP BY id),
h AS (
  SELECT r.id, f.first_feed_time, min(r.happened) AS happened
  FROM r JOIN f ON r.id = f.id AND r.feed_time = f.first_feed_time GROUP BY ALL)
SELECT id AS properties_id, happened, first_feed_time,
       CAST((year(first_feed_time AT TIME ZONE 'UTC') * 12 + month(first_feed_time AT TIME ZONE 'UTC'))
            - (year(happened) * 12 + month(happened)) - 1 AS INTEGER) AS delay_months
FROM h
WHERE happened IS NOT NULL
  AND (year(first_feed_time AT TIME ZONE 'UTC') * 12 + month(first_feed_time AT TIME ZONE 'UTC'))
      - (year(happened) * 12 + month(happened)) - 1 > 0
