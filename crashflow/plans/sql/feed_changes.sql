WITH f AS (SELECT feed_file, min(feed_time) AS file_time FROM accident_features GROUP BY feed_file),
r AS (
  SELECT a.feed_file, f.file_time, a.properties.id AS id,
         md5(CAST(struct_pack(y := a.type, g := a.geometry, p := a.properties) AS VARCHAR)) AS v
  FROM accident_features a JOIN f ON a.feed_file = f.feed_file),
per_file AS (
  SELECT feed_file, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
         count(DISTINCT md5(CAST(struct_pack(f := feed_file, t := feed_time, y := type, g := geometry, p := properties) AS VARCHAR))) AS distinct_rows
  FROM (SELECT a.*, a.properties.id AS id FROM accident_features a) GROUP BY feed_file),
first_seen AS (
  SELECT id, v, arg_min(feed_file, struct_pack(t := file_time, f := feed_file)) AS first_file
  FROM r WHERE id IS NOT NULL GROUP BY id, v),
new_version AS (SELECT DISTINCT id, first_file AS feed_file FROM first_seen),
id_files AS (
  SELECT id, feed_file, row_number() OVER (PARTITION BY id ORDER BY file_time, feed_file) AS rn
  FROM (SELECT DISTINCT id, feed_file, file_time FROM r WHERE id IS NOT NULL)),
cls AS (
  SELECT i.feed_file, i.rn = 1 AS is_new, i.rn > 1 AND n.id IS NOT NULL AS is_revised
  FROM id_files i LEFT JOIN new_version n ON n.id = i.id AND n.feed_file = i.feed_file),
per_ids AS (
  SELECT feed_file, count(*) AS ids, count(*) FILTER (WHERE is_new) AS new_ids,
         count(*) FILTER (WHERE is_revised) AS revised_ids
  FROM cls GROUP BY feed_file)
SELECT f.feed_file, f.file_time AS feed_time, p.rows, p.null_id_rows,
       coalesce(i.ids, 0) AS ids, coalesce(i.new_ids, 0) AS new_ids, coalesce(i.revised_ids, 0) AS revised_ids,
       coalesce(i.ids, 0) - coalesce(i.new_ids, 0) - coalesce(i.revised_ids, 0) AS redelivered_ids,
       p.rows - p.distinct_rows AS repeated_rows
FROM f JOIN per_file p ON p.feed_file = f.feed_file LEFT JOIN per_ids i ON i.feed_file = f.feed_file
