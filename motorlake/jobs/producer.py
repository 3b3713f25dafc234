"""Publish readings to a topic."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_finite
from motorlake.functions.times import HOUR_MS
from motorlake.operators.audits import require
from motorlake.plans.fleet import Fleet, synthesize_fleet
from motorlake.plans.messages import encode
from motorlake.plans.readings import exclude_outliers
from motorlake.sources.run_log import logged_stage
from motorlake.sources.staging import unique_name
from motorlake.sources.topics import Topic
from motorlake.sources.warehouse import Warehouse

PILOT_FLEET = Fleet(devices=10, readings_per_pid=150, prefix="LIVE", span_ms=HOUR_MS)


def publish_readings(
    readings: DataFrame, topic: Topic, warehouse: Warehouse
) -> DataFrame:
    """Publish each reading as a JSON message, verify the delivered count, and return the messages from the topic.

    Non-finite values are skipped because JSON cannot represent them. The remaining rows are counted during the write.
    """
    publication_id = unique_name("publication")
    observation = Observation()
    finite_readings = readings.filter(is_finite("value")).observe(
        observation, F.count("*").alias("readings")
    )
    with logged_stage(warehouse, "streaming_producer", publication_id):
        delivered = topic.send(encode(finite_readings), publication_id)
        expected = observation.get["readings"]
        actual = delivered.count()
        require(
            actual == expected,
            f"all {expected} messages were delivered once; the topic holds {actual}",
        )
    return delivered


def publish_pilot_feed(
    silver: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    as_of: datetime,
    seed: int,
    fleet: Fleet = PILOT_FLEET,
) -> DataFrame:
    """Publish a small synthetic fleet modeled on the silver readings, to test the consumer before devices exist."""
    return publish_readings(
        synthesize_fleet(exclude_outliers(silver), as_of, seed, fleet), topic, warehouse
    )
