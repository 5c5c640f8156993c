-- Known-user sessions per platform of their first row, and those reaching a play, a rating and an upgrade page.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, sessionId, ts, CASE WHEN userAgent IS NULL THEN 'Unknown' WHEN contains(userAgent, 'iPhone') THEN 'iPhone' WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac' WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform, page FROM log_events),
s AS (SELECT user_id, sessionId, arg_min(platform, (ts, platform)) AS platform,
             max(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS played,
             max(CASE WHEN page IN ('Thumbs Up', 'Thumbs Down') THEN 1 ELSE 0 END) AS rated,
             max(CASE WHEN page = 'Upgrade' THEN 1 ELSE 0 END) AS upgrade
      FROM r WHERE user_id IS NOT NULL GROUP BY user_id, sessionId)
SELECT platform, count(*) AS sessions, sum(played)::BIGINT AS played_sessions, sum(rated)::BIGINT AS rated_sessions,
       sum(upgrade)::BIGINT AS upgrade_sessions, sum(played) / count(*) AS played_share,
       sum(rated) / count(*) AS rated_share, sum(upgrade) / count(*) AS upgrade_share
FROM s GROUP BY platform
