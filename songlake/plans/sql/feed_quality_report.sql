-- Per-column rows, NULLs, blank strings and distinct values of both feeds.
SELECT 'song_records' AS table_name, 'track_id' AS column_name, count(*) AS row_count, count(*) - count(track_id) AS null_count, (count(*) FILTER (WHERE regexp_matches(track_id, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT track_id) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'num_songs' AS column_name, count(*) AS row_count, count(*) - count(num_songs) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT num_songs) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_id' AS column_name, count(*) AS row_count, count(*) - count(artist_id) AS null_count, (count(*) FILTER (WHERE regexp_matches(artist_id, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT artist_id) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_latitude' AS column_name, count(*) AS row_count, count(*) - count(artist_latitude) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT artist_latitude) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_longitude' AS column_name, count(*) AS row_count, count(*) - count(artist_longitude) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT artist_longitude) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_location' AS column_name, count(*) AS row_count, count(*) - count(artist_location) AS null_count, (count(*) FILTER (WHERE regexp_matches(artist_location, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT artist_location) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_name' AS column_name, count(*) AS row_count, count(*) - count(artist_name) AS null_count, (count(*) FILTER (WHERE regexp_matches(artist_name, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT artist_name) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'song_id' AS column_name, count(*) AS row_count, count(*) - count(song_id) AS null_count, (count(*) FILTER (WHERE regexp_matches(song_id, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT song_id) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'title' AS column_name, count(*) AS row_count, count(*) - count(title) AS null_count, (count(*) FILTER (WHERE regexp_matches(title, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT title) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'duration' AS column_name, count(*) AS row_count, count(*) - count(duration) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT duration) AS distinct_count FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'year' AS column_name, count(*) AS row_count, count(*) - count(year) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT year) AS distinct_count FROM song_records
UNION ALL
SELECT 'log_events' AS table_name, 'ts' AS column_name, count(*) AS row_count, count(*) - count(ts) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT ts) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'userId' AS column_name, count(*) AS row_count, count(*) - count(userId) AS null_count, (count(*) FILTER (WHERE regexp_matches(userId, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT userId) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'sessionId' AS column_name, count(*) AS row_count, count(*) - count(sessionId) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT sessionId) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'itemInSession' AS column_name, count(*) AS row_count, count(*) - count(itemInSession) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT itemInSession) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'page' AS column_name, count(*) AS row_count, count(*) - count(page) AS null_count, (count(*) FILTER (WHERE regexp_matches(page, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT page) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'auth' AS column_name, count(*) AS row_count, count(*) - count(auth) AS null_count, (count(*) FILTER (WHERE regexp_matches(auth, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT auth) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'level' AS column_name, count(*) AS row_count, count(*) - count(level) AS null_count, (count(*) FILTER (WHERE regexp_matches(level, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT level) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'song' AS column_name, count(*) AS row_count, count(*) - count(song) AS null_count, (count(*) FILTER (WHERE regexp_matches(song, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT song) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'artist' AS column_name, count(*) AS row_count, count(*) - count(artist) AS null_count, (count(*) FILTER (WHERE regexp_matches(artist, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT artist) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'length' AS column_name, count(*) AS row_count, count(*) - count(length) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT length) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'firstName' AS column_name, count(*) AS row_count, count(*) - count(firstName) AS null_count, (count(*) FILTER (WHERE regexp_matches(firstName, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT firstName) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'lastName' AS column_name, count(*) AS row_count, count(*) - count(lastName) AS null_count, (count(*) FILTER (WHERE regexp_matches(lastName, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT lastName) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count, (count(*) FILTER (WHERE regexp_matches(gender, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT gender) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) - count(location) AS null_count, (count(*) FILTER (WHERE regexp_matches(location, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT location) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'userAgent' AS column_name, count(*) AS row_count, count(*) - count(userAgent) AS null_count, (count(*) FILTER (WHERE regexp_matches(userAgent, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT userAgent) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'registration' AS column_name, count(*) AS row_count, count(*) - count(registration) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT registration) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'method' AS column_name, count(*) AS row_count, count(*) - count(method) AS null_count, (count(*) FILTER (WHERE regexp_matches(method, '^\s*$')))::BIGINT AS blank_count, count(DISTINCT method) AS distinct_count FROM log_events
UNION ALL
SELECT 'log_events' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT status) AS distinct_count FROM log_events
