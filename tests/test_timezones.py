"""Results do not depend on the session time zone."""

import pytest

from sprintlens.plans import events, live, presented, sessions, sprints
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (sprints, "SPRINTS_SQL"),
    (presented, "PRESENTED_SPRINTS_SQL"),
    (events, "EVENT_USER_SPRINTS_SQL"),
    (sessions, "SPRINT_MINUTE_PROFILE_SQL"),
    (live, "LIVE_VS_EXPORT_SPRINTS_SQL"),
]


@pytest.fixture()
def prague(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_same_results_in_a_zone_with_daylight_saving(prague, module, name):
    d = data_dir("0.01")
    assert_same(getattr(module, name[:-4].lower())(prague, d), duck(d), getattr(module, name))
