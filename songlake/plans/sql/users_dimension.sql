-- Distinct user descriptions seen on plays.
SELECT DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE page = 'NextSong'
