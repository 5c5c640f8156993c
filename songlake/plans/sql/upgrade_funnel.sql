-- Users reaching each step of the upgrade funnel, in order.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, page FROM log_events),
u AS (SELECT user_id, min(ts) FILTER (WHERE page = 'NextSong') AS fp FROM r WHERE user_id IS NOT NULL GROUP BY user_id),
v AS (SELECT r.user_id, min(r.ts) AS vt FROM r JOIN u USING (user_id) WHERE r.page = 'Upgrade' AND r.ts >= u.fp GROUP BY r.user_id),
s AS (SELECT DISTINCT r.user_id FROM r JOIN v USING (user_id) WHERE r.page = 'Submit Upgrade' AND r.ts >= v.vt)
SELECT 1 AS step, 'active' AS step_name, (SELECT count(*) FROM u) AS users
UNION ALL SELECT 2, 'played', (SELECT count(fp) FROM u)
UNION ALL SELECT 3, 'visited_upgrade', (SELECT count(*) FROM v)
UNION ALL SELECT 4, 'submitted_upgrade', (SELECT count(*) FROM s)
