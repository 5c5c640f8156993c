"""Jobs over a data root: each reads the input tables it needs and returns a DataFrame.

The root holds ``song_records``, ``log_events``, ``raw_files`` and
``feed_archives`` as Parquet. Jobs that store tables write them under a fresh
folder of the session's checkpoint location and return what they read back.
"""
