-- Ten most played artist names with distinct listeners.
WITH t AS (
  SELECT artist, count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
  FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, listeners
FROM t ORDER BY plays DESC, artist LIMIT 10
