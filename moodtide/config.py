"""Defaults of the sentiment service, gathered in one place.

The tracked keyword, language list, topic names, window sizes and the
micro-batch interval are the settings of the original service; everything
else (watermarks, size limits) is chosen here so that the jobs run on
event time at cluster scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Topic names that link the three stages of the service.
TWEET_TOPIC = "tweet"
SENTIMENT_TOPIC = "sentiment"
AVERAGE_TOPIC = "average"

# Original service settings: follow 'happy' in English posts, average
# scores over 2-second windows that slide every 2 seconds, 1-second batches.
DEFAULT_TERMS = ("happy",)
DEFAULT_LANGUAGES = ("en",)
WINDOW = "2 seconds"
SLIDE = "2 seconds"
TRIGGER_INTERVAL = "1 second"

# Landed files that one micro-batch of a replay reads at most.
MAX_FILES_PER_TRIGGER = 1000

# Largest lookup table (lexicon, modifier list) that is
# shipped inside the query plan as a literal.  Above it the jobs refuse to
# inline the table, so no unbounded table is ever pulled to the driver.
MAX_INLINE_ROWS = 200_000


@dataclass(frozen=True)
class ServiceConfig:
    """Settings of one running service, with the original values as defaults.

    Rows are timed by their arrival, so none is late and windows stay open.  With
    ``time='ts'`` a ``watermark`` bounds how long a window can still change.
    ``kafka_options`` names the broker (``kafka.bootstrap.servers``).  Stored means
    are compacted every ``compact_every`` batches.
    """

    name: str = "default"
    terms: tuple[str, ...] = DEFAULT_TERMS
    languages: tuple[str, ...] = DEFAULT_LANGUAGES
    window: str = WINDOW
    slide: str = SLIDE
    time: str = "arrived_at"
    watermark: str | None = None
    trigger: str = TRIGGER_INTERVAL
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
    tweet_topic: str = TWEET_TOPIC
    sentiment_topic: str = SENTIMENT_TOPIC
    average_topic: str = AVERAGE_TOPIC
    charset: str = "UTF-8"
    compact_every: int = 1000
    kafka_options: dict = field(default_factory=dict)

    def broker_options(self, topic: str | None = None) -> dict:
        return {"topic": topic or self.average_topic, **self.kafka_options}
