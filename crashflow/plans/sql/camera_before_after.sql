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
considered AS (SELECT * FROM sites WHERE has_camera_sign AND installed_on IS NOT NULL),
pairs AS (
  SELECT s.site_id, date_diff('day', s.installed_on, CAST(a.ts AS DATE)) AS offset_days
  FROM acc a CROSS JOIN considered s
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND a.ts IS NOT NULL AND 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.long) - radians(a.lon)) / 2), 2)))) <= 100)
SELECT s.site_id, s.installed_on,
       count(p.site_id) FILTER (WHERE p.offset_days BETWEEN -365 AND -1) AS before,
       count(p.site_id) FILTER (WHERE p.offset_days BETWEEN 0 AND 364) AS after
FROM considered s LEFT JOIN pairs p ON p.site_id = s.site_id GROUP BY ALL
