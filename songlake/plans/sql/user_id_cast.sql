-- Each distinct user id text and its lenient integer value.
SELECT userId, TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id FROM (SELECT DISTINCT userId FROM log_events)
