"""murai: a Spark-native pipeline for social-media posts.

It stages nested JSON posts into date-partitioned Parquet for SQL, builds keyed
search documents with a per-field term table, extracts English and Malay
lexicon and text features, trains a random-forest sentiment classifier and
scores posts in batch or as a stream. Every step is a DataFrame transformation
that Spark plans and runs; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
