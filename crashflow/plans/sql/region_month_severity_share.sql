WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
t AS (SELECT coalesce(try_strptime(properties.datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(properties.datetime, '%Y-%m-%d %H:%M')) AS ts, properties.region AS region, coalesce(properties.dead_count > 0, false) AS fatal FROM cur),
c AS (SELECT region, year(ts) * 12 + month(ts) AS m, strftime(ts, '%Y-%m') AS month, count(*) AS accidents, count(*) FILTER (WHERE fatal) AS fatal
      FROM t WHERE ts IS NOT NULL GROUP BY ALL),
b AS (SELECT c.region, c.month, c.accidents, c.fatal, coalesce(sum(p.accidents), 0) AS base_accidents, coalesce(sum(p.fatal), 0) AS base_fatal
      FROM c LEFT JOIN c p ON p.region IS NOT DISTINCT FROM c.region AND p.m BETWEEN c.m - 12 AND c.m - 1 GROUP BY ALL),
s AS (SELECT *, fatal / accidents AS share, CASE WHEN base_accidents > 0 THEN base_fatal / base_accidents END AS base_share,
             (fatal + base_fatal) / (accidents + base_accidents) AS p FROM b),
z AS (SELECT *, CASE WHEN base_accidents > 0 AND p > 0 AND p < 1
                     THEN (share - base_share) / sqrt(p * (1 - p) * (1 / accidents + 1 / base_accidents)) END AS z FROM s)
SELECT region, month, accidents, fatal, share, base_accidents, base_fatal, base_share, z, coalesce(abs(z) > 2.576, false) AS stands_out FROM z
