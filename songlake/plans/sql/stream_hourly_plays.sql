-- Plays and exact distinct known listeners per UTC hour window.
SELECT make_timestamp((ts // 3600000) * 3600000000) AS window_start,
       make_timestamp((ts // 3600000 + 1) * 3600000000) AS window_end,
       count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1, 2
