WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1), sites AS (
  SELECT site_id, lat, long, has_speed_sign, has_camera_sign, speed_limit, district, installed_on FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY lat, long, name NULLS FIRST, has_speed_sign NULLS FIRST,
                                 has_camera_sign NULLS FIRST, speed_limit NULLS FIRST, district NULLS FIRST, installed_on NULLS FIRST) AS rn
    FROM camera_sites WHERE lat IS NOT NULL AND long IS NOT NULL)
  WHERE rn = 1), acc AS (
  SELECT properties_id, properties.point.lat AS lat,
         CASE WHEN regexp_full_match(properties.point.long, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(properties.point.long) AS DOUBLE) END AS lon,
         coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) AS ts
  FROM cur),
states AS (
  SELECT site_id, changed_on, min((has_speed_sign, has_camera_sign)) AS flags FROM site_history
  WHERE has_speed_sign IS NOT NULL AND has_camera_sign IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, lag(flags) OVER (PARTITION BY site_id ORDER BY changed_on) AS was FROM states),
changes AS (
  SELECT site_id, changed_on, lag(changed_on) OVER w AS since, lead(changed_on) OVER w AS until
  FROM marked WHERE was <> flags WINDOW w AS (PARTITION BY site_id ORDER BY changed_on)),
years AS (SELECT unnest(generate_series(min(year(ts)), max(year(ts)))) AS year FROM acc),
near AS (
  SELECT s.site_id, CAST(a.ts AS DATE) AS day
  FROM acc a CROSS JOIN sites s
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND a.ts IS NOT NULL AND 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.long) - radians(a.lon)) / 2), 2)))) <= 100)
SELECT c.site_id, c.changed_on, y.year,
       count(n.day) FILTER (WHERE n.day < c.changed_on AND (c.since IS NULL OR n.day >= c.since)) AS before,
       count(n.day) FILTER (WHERE n.day >= c.changed_on AND (c.until IS NULL OR n.day < c.until)) AS after
FROM changes c JOIN sites s ON s.site_id = c.site_id
JOIN years y ON (c.since IS NULL OR y.year >= year(c.since)) AND (c.until IS NULL OR y.year <= year(c.until - 1))
LEFT JOIN near n ON n.site_id = c.site_id AND year(n.day) = y.year
GROUP BY ALL
