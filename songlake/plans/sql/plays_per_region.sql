-- Plays and listeners per region, the text after the location's last comma.
SELECT CASE WHEN strpos(location, ',') > 0
            THEN regexp_replace(regexp_extract(location, ',([^,]*)$', 1), '^\s+|\s+$', '', 'g') END AS region,
       count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1
