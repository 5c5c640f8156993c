-- Users by month of first play, counted in each month they play.
WITH m AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, strftime(make_timestamp(ts * 1000), '%Y-%m') AS activity_month
  FROM log_events WHERE page = 'NextSong'),
c AS (SELECT user_id, min(activity_month) AS cohort_month FROM m WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT cohort_month, activity_month, count(*) AS users FROM m JOIN c USING (user_id) GROUP BY 1, 2
