"""How the feed's repeats are brought together: a task must not gather a whole file split in memory."""

from __future__ import annotations

import pytest

from isoterma import schemas
from isoterma.operators import cleaning


@pytest.fixture
def feed(spark):
    return spark.createDataFrame([], schemas.RAW_FEED)


def before_the_shuffle(df, capsys):
    """The part of a plan that runs on file splits."""
    df.explain()
    return capsys.readouterr().out.rsplit("Exchange", 1)[1]


def test_deduplication_groups_after_the_shuffle(feed, capsys):
    assert "Aggregate" not in before_the_shuffle(cleaning.deduplicate_raw_feed(feed), capsys)
