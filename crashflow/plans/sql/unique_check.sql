SELECT properties.id AS properties_id, count(*) AS rows,
       count(DISTINCT md5(CAST(struct_pack(f := feed_file, t := feed_time, y := type, g := geometry, p := properties) AS VARCHAR))) AS distinct_rows,
       count(DISTINCT feed_file) AS files
FROM accident_features GROUP BY 1
HAVING count(*) > 1 OR properties.id IS NULL
