WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
c AS (SELECT properties.region AS region, properties.address AS address, count(*) AS accidents,
             sum(properties.dead_count) AS dead
      FROM cur WHERE properties.address IS NOT NULL GROUP BY ALL)
SELECT region, rank, address, accidents, dead FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY accidents DESC, address) AS INTEGER) AS rank FROM c)
WHERE rank <= 5
