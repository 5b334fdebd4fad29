SELECT area_key, area FROM area_names
WHERE area_key IN (
    SELECT lower(area) FROM entries JOIN record_areas USING (record_id)
    WHERE lower(category) IN ('oncology', 'cross-field studies')
)
