WITH r AS (
  SELECT feed_file,
    properties IS NULL OR properties.id IS NULL AS id_missing,
    type IS NULL OR type <> 'Feature' AS not_feature,
    geometry IS NULL OR geometry.type IS NULL OR geometry.type <> 'Point' OR geometry.coordinates IS NULL
      OR len(geometry.coordinates) <> 2 OR list_count(geometry.coordinates) <> 2 AS geometry_invalid,
    properties.point IS NULL OR properties.point.lat IS NULL OR properties.point.long IS NULL AS point_missing,
    properties.point.long IS NOT NULL
      AND NOT regexp_full_match(properties.point.long, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') AS longitude_not_number,
    coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) IS NULL AS datetime_invalid
  FROM accident_features),
u AS (
  UNPIVOT r ON id_missing, not_feature, geometry_invalid, point_missing, longitude_not_number, datetime_invalid
  INTO NAME rule VALUE broken)
SELECT feed_file, rule, count(*) AS rows FROM u WHERE broken GROUP BY ALL
