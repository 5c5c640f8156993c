-- Ten most played titles with distinct listeners.
WITH t AS (
  SELECT song, count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
  FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song) AS INTEGER) AS rank, song, plays, listeners
FROM t ORDER BY plays DESC, song LIMIT 10
