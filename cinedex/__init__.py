"""cinedex: keep a searchable film index in step with a normalized catalogue, on Spark.

The library turns five relational tables (films, people, genres and their two link
tables) into nested search documents, detects changed rows after saved cursors,
fans changes out to the films they affect, rebuilds and validates those documents,
and upserts them into a versioned document store in restartable batch or
Structured Streaming jobs. Over the same documents it builds an inverted index
with an English/Russian analysis chain and answers ranked, fuzzy, nested and
faceted searches as DataFrame jobs.
"""

__version__ = "0.1.0"
