WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
t AS (SELECT year(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M'))) * 12 + month(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M'))) - 1 AS m, properties.region AS region FROM cur WHERE coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) IS NOT NULL),
c AS (SELECT m, region, count(*) AS n FROM t GROUP BY ALL),
grid AS (
  SELECT mm.m, k.region FROM (SELECT DISTINCT region FROM c) k,
       (SELECT unnest(generate_series(min(m), max(m))) AS m FROM c) mm),
g AS (SELECT grid.m, grid.region, coalesce(c.n, 0) AS accidents
      FROM grid LEFT JOIN c ON c.m = grid.m AND c.region IS NOT DISTINCT FROM grid.region)
SELECT region, printf('%04d-%02d', CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER)) AS month, accidents,
       sum(accidents) OVER (PARTITION BY region ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12
FROM g
