"""tunedeck: a Spark-native warehouse for music-streaming activity logs.

It loads an app's raw activity log and its song catalogue into typed staging
tables, derives a star schema (one song-play fact, user, song, artist and time
dimensions), stores it as Parquet tables, and answers reporting, sessionisation,
graph, sketch, streaming and model-training questions over it. All heavy work is
expressed with DataFrame operations so that Catalyst plans it and executors run
it; nothing passes whole through the Spark driver.
"""

__version__ = "0.1.0"
