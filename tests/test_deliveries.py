"""Later deliveries: archives unpacked to files, increments, history, and cross-checks against the log."""

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from songlake.operators import dimensions as D
from songlake.schemas import LOG_EVENT_COLUMNS
from songlake.sources.lake import read_table
from tests.compare import bag


def _archive(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return bytearray(buf.getvalue())


def _archives(spark, rows):
    table = spark.createDataFrame(rows, "path string, second long, content binary")
    return table.select("path", F.timestamp_seconds("second").alias("modificationTime"), F.length("content").cast("long").alias("length"), "content")


def _unpacked(rows):
    """The raw lines left after unpacking readable archives in order, the plain way."""
    files = {}
    for row in sorted(rows, key=lambda r: (r.modificationTime, r.path)):
        try:
            z = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        files |= {i.filename: z.read(i).decode() for i in z.infolist() if i.filename.endswith(".json") and "__MACOSX" not in i.filename}
    return [(path, n, line) for path, text in files.items() for n, line in enumerate(text.split("\n"), 1)]


def test_latest_file_of_a_path_wins_and_a_large_archive_is_shared(spark, workdir):
    from songlake.sources.archives import unpack_archives

    # Made-up archive members, among them names that must not be written.
    many = {f"song_data/A/B/C/TR{i}.json": f'{{"year": {i}}}' for i in range(60)}
    rows = [
        ("b.zip", 5, _archive(many | {"song_data/A/../../../escape.json": "x", "notes.json": "x", "log_data/README.txt": "x"})),
        ("a.zip", 5, _archive({"song_data/A/B/C/TR1.json": "older: same time, lesser path"})),
        ("c.zip", 9, _archive({"song_data/A/B/C/TR2.json": '{"year": 2000}', "log_data/2018-11-01-events.json": "{}"})),
        ("d.zip", 9, bytearray(b"not an archive")),
        ("e.zip", 9, None),
    ]
    unreadable = unpack_archives(_archives(spark, rows), f"file:{workdir}/feeds", f"{workdir}/members", bytes_per_task=20_000)
    assert {r.archive for r in unreadable.collect()} == {"d.zip", "e.zip"}
    found = {}
    for base, _, names in os.walk(workdir):
        found |= {os.path.join(base, n): open(os.path.join(base, n)).read() for n in names if n.endswith(".json")}
    want = many | {"song_data/A/B/C/TR2.json": '{"year": 2000}', "log_data/2018-11-01-events.json": "{}"}
    assert found == {f"{workdir}/feeds/{name}": text for name, text in want.items()}


def _same_as_full_refresh(spark, out, songs, log):
    for name, rows in {
        "songs": D.build_songs(songs), "artists": D.build_artists(songs), "users": D.build_users(log), "time": D.build_time(log),
        "songplays": D.build_songplays(log, D.build_songs(songs)).drop("songplay_id"),
    }.items():
        assert bag(read_table(spark, out, name).select(*rows.columns).collect()) == bag(rows.collect()), name


def _event(ts, song, user="1", page="NextSong"):
    return {**dict.fromkeys(LOG_EVENT_COLUMNS), "ts": ts, "song": song, "userId": user, "page": page, "level": "free"}


def _song(track, title, artist="AR1", year=2000):
    return {"track_id": track, "num_songs": 1, "artist_id": artist, "artist_latitude": None, "artist_longitude": None, "artist_location": "",
            "artist_name": "N", "song_id": f"SO{title}", "title": title, "duration": 1.0, "year": year}
