"""Readings stay spread over tasks, however well they compress."""

from __future__ import annotations

import pytest

from tests.readings import meters_frame, readings_frame, series
from wattlens.operators.readings import current_readings, duplicate_audit
from wattlens.plans.stored import find_absent


@pytest.mark.parametrize(
    "job",
    [
        lambda readings, meters: current_readings(readings),
        lambda readings, meters: duplicate_audit(readings),
        lambda readings, meters: find_absent(readings, meters),
    ],
    ids=["current", "audit", "absent"],
)
def test_tasks_are_as_many_as_the_session_says(spark, capsys, job):
    job(readings_frame(spark, series(1, [1.0, None, 2.0], [0, 1, 9])), meters_frame(spark, {1: 60})).explain()
    number = spark.conf.get("spark.sql.shuffle.partitions")
    # Spark joins partitions of other exchanges at run time.
    assert any(f", {number}), REPARTITION_BY_NUM" in line for line in capsys.readouterr().out.splitlines())
