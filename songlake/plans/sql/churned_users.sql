-- Users who cancelled, with activity before the cancellation.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, page, level FROM log_events),
c AS (SELECT user_id, min(ts) AS churn_ts FROM r WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL GROUP BY user_id)
SELECT c.user_id, c.churn_ts,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.churn_ts) AS plays_before,
       max(r.level) FILTER (WHERE r.ts = c.churn_ts) AS level_at_churn,
       count(DISTINCT CAST(make_timestamp(r.ts * 1000) AS DATE)) FILTER (WHERE r.ts <= c.churn_ts) AS active_days
FROM c JOIN r USING (user_id) GROUP BY c.user_id, c.churn_ts
