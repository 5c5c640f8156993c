-- Plays per month and level, with the level's share of the month.
WITH c AS (
  SELECT year(make_timestamp(ts * 1000))::INT AS year, month(make_timestamp(ts * 1000))::INT AS month,
         level, count(*) AS plays
  FROM log_events WHERE page = 'NextSong' GROUP BY 1, 2, 3)
SELECT year, month, level, plays, plays / sum(plays) OVER (PARTITION BY year, month) AS share FROM c
