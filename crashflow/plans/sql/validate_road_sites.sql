SELECT site_id, count(*) AS rows,
       count(DISTINCT md5(CAST(struct_pack(a := site_id, b := name, c := lat, d := long, e := has_speed_sign,
                                           f := has_camera_sign, g := speed_limit, h := district, i := installed_on) AS VARCHAR))) AS distinct_rows,
       bool_or(lat IS NULL OR long IS NULL) AS missing_position,
       bool_or(has_speed_sign IS NULL OR has_camera_sign IS NULL) AS missing_flags
FROM camera_sites GROUP BY site_id
HAVING count(*) > 1 OR bool_or(lat IS NULL OR long IS NULL) OR bool_or(has_speed_sign IS NULL OR has_camera_sign IS NULL)
