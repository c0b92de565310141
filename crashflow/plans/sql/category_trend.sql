WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
t AS (SELECT year(coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M'))) AS year, properties.category AS category FROM cur WHERE coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) IS NOT NULL),
c AS (SELECT year, category, count(*) AS n FROM t GROUP BY ALL),
grid AS (
  SELECT y.year, k.category FROM (SELECT DISTINCT category FROM c) k,
       (SELECT unnest(generate_series(min(year), max(year))) AS year FROM c) y),
g AS (SELECT grid.year, grid.category, coalesce(c.n, 0) AS accidents
      FROM grid LEFT JOIN c ON c.year = grid.year AND c.category IS NOT DISTINCT FROM grid.category)
SELECT CAST(year AS INTEGER) AS year, category, accidents,
       lag(accidents) OVER (PARTITION BY category ORDER BY year) AS prev_accidents,
       accidents - lag(accidents) OVER (PARTITION BY category ORDER BY year) AS change
FROM g
