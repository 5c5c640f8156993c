-- Played titles absent from the catalogue, flagged when a trimmed, lower-cased title matches.
WITH p AS (
  SELECT song, count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
  FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song),
n AS (SELECT DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS k FROM song_records WHERE title IS NOT NULL)
SELECT song, plays, listeners,
       lower(regexp_replace(song, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM n) AS near_match
FROM p WHERE song NOT IN (SELECT title FROM song_records WHERE title IS NOT NULL)
