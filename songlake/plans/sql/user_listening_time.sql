-- Listening totals per known user.
SELECT user_id, count(*) AS plays, coalesce(sum(length), 0) / 3600 AS listened_hours,
       count(DISTINCT song) AS distinct_songs, min(ts) AS first_play_ts, max(ts) AS last_play_ts
FROM (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, * FROM log_events WHERE page = 'NextSong')
WHERE user_id IS NOT NULL GROUP BY user_id
