-- Plays, listeners and paid plays per UTC hour of day.
SELECT hour(make_timestamp(ts * 1000))::INT AS hour, count(*) AS plays,
       count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM log_events WHERE page = 'NextSong' GROUP BY 1
