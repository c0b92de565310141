WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
t AS (SELECT year(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M'))) AS year, properties.region AS region, properties.dead_count AS dead FROM cur WHERE coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) IS NOT NULL),
c AS (SELECT year, region, count(*) AS n, sum(dead) AS dead FROM t GROUP BY ALL),
grid AS (
  SELECT y.year, k.region FROM (SELECT DISTINCT region FROM c) k,
       (SELECT unnest(generate_series(min(year), max(year))) AS year FROM c) y),
g AS (SELECT grid.year, grid.region, coalesce(c.n, 0) AS accidents, coalesce(c.dead, 0) AS dead
      FROM grid LEFT JOIN c ON c.year = grid.year AND c.region IS NOT DISTINCT FROM grid.region),
l AS (SELECT *, lag(accidents) OVER (PARTITION BY region ORDER BY year) AS prev_accidents FROM g)
SELECT region, CAST(year AS INTEGER) AS year, accidents, dead, prev_accidents,
       CASE WHEN prev_accidents IS NULL OR prev_accidents = 0 THEN NULL
            ELSE 100.0 * (accidents - prev_accidents) / prev_accidents END AS change_pct
FROM l
