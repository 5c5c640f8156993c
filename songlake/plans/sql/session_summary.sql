-- One summary row per (user id, app session).
SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS listened_seconds,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS distinct_songs
FROM log_events GROUP BY 1, 2
