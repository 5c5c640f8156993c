-- Per UTC hour with a starting play: starts, the most plays going on at one moment, and the first such millisecond.
-- The number going on only rises at a start, so starts and the hour's first instant are all that can be a peak.
WITH p AS (SELECT ts, ts + CAST(floor(length * 1000) AS BIGINT) AS till
           FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND isfinite(length) AND length > 0)),
h AS (SELECT ts // 3600000 AS hour, count(*) AS plays_started FROM p GROUP BY 1),
moments AS (SELECT hour, hour * 3600000 AS moment FROM h UNION SELECT ts // 3600000, ts FROM p),
started AS (SELECT ts AS moment, count(*) AS n FROM p GROUP BY 1), ended AS (SELECT till AS moment, count(*) AS n FROM p GROUP BY 1),
s AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n FROM started), e AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n FROM ended),
going AS (SELECT m.hour, m.moment, coalesce(s.n, 0) - coalesce(e.n, 0) AS n
          FROM moments m ASOF LEFT JOIN s ON m.moment >= s.moment ASOF LEFT JOIN e ON m.moment >= e.moment),
best AS (SELECT hour, moment, n, row_number() OVER (PARTITION BY hour ORDER BY n DESC, moment) AS place FROM going)
SELECT make_timestamp(hour * 3600000000) AS hour, plays_started, CAST(n AS BIGINT) AS peak_plays, moment AS peak_ts
FROM best JOIN h USING (hour) WHERE place = 1
