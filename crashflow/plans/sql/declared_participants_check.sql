WITH cur AS (
  SELECT * FROM (
    SELECT properties.id AS properties_id, feed_time, feed_file, type, geometry, properties,
           row_number() OVER (PARTITION BY properties.id ORDER BY feed_time DESC, feed_file DESC) AS rn
    FROM accident_features WHERE properties.id IS NOT NULL)
  WHERE rn = 1),
l AS (
  SELECT properties_id, properties.participants_count AS declared,
         coalesce(list_sum(list_transform(list_filter(properties.vehicles, lambda v: v IS NOT NULL),
                                          lambda v: coalesce(len(v.participants), 0))), 0)
         + coalesce(len(properties.participants), 0) AS listed
  FROM cur)
SELECT properties_id, declared, listed FROM l WHERE declared IS NULL OR declared <> listed
