-- Plays and listeners per client platform.
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown' WHEN contains(userAgent, 'iPhone') THEN 'iPhone' WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac' WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform, count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1
