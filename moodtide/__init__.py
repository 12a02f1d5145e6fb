"""moodtide: keyword-tracking sentiment over post streams, built on Spark.

Posts are read from landed files or message topics, filtered by language tag
and tracked terms, scored with a lexicon-and-rule sentiment model written as
native Spark expressions, and averaged over event-time windows.  Every
transformation is a DataFrame -> DataFrame function, so the same code runs in
batch jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
