"""The running service: posts that land, a stop and a restart."""

from datetime import datetime

import pytest

from moodtide.config import ServiceConfig
from moodtide.functions.polarity import PolarityModel

T0 = datetime(2025, 6, 2)


def test_broker_settings():
    config = ServiceConfig(average_topic="mood", kafka_options={"kafka.bootstrap.servers": "broker:9092"})
    assert config.broker_options() == {"topic": "mood", "kafka.bootstrap.servers": "broker:9092"}
