-- Days from a free user's first event to the first paid event, with plays before it.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, level, page FROM log_events),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts,
        CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END, level) AS n FROM r WHERE user_id IS NOT NULL),
c AS (SELECT user_id, max(ts) FILTER (WHERE n = 1) AS first_ts, max(level) FILTER (WHERE n = 1) AS first_level,
             min(ts) FILTER (WHERE level = 'paid') AS paid_ts FROM o GROUP BY user_id)
SELECT c.user_id, c.first_ts, c.paid_ts, (c.paid_ts - c.first_ts) / 86400000.0 AS days_to_paid,
       (SELECT count(*) FROM r WHERE r.user_id = c.user_id AND r.page = 'NextSong' AND r.ts < c.paid_ts) AS plays_before
FROM c WHERE c.first_level = 'free' AND c.paid_ts IS NOT NULL
