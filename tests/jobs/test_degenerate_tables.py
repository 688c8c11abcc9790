"""No job fails or gives NaN on tables that leave nothing to summarise or to learn."""

import datetime
import re

import pytest

from farelane.concurrency import map_concurrently
from farelane.jobs import all_jobs, stated_sql
from farelane.sources.schemas import TRIP_COORDINATES
from tests.support.awkward import make_log_line
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.tables import degrees, write_tables


def make_key_only_tables(count: int) -> dict[str, list[dict]]:
    """Rows in which every field that may be null is null."""
    days = [datetime.date(2017, 1, 1) + datetime.timedelta(day) for day in range(count)]
    return {
        **{
            name: [{"id": str(n)} for n in range(count)]
            for name in ("rides", "drivers", "riders")
        },
        **{name: [{"line": ""}] * count for name in ("access_logs", "posts")},
        **{name: [{}] * count for name in ("ride_routes", "ride_reviews")},
        "weather": [{"station_id": "1", "obs_date": day} for day in days],
        "score_requests": [{"request_id": 1}] * count,
    }


def make_constant_tables(count: int, playcount: int) -> dict[str, list[dict]]:
    """Rows that differ in nothing but their keys."""
    ride = {
        "driver_id": "0",
        "rider_id": "0",
        "date_time": "2017-01-01 10:00",
        "cancelled": 0,
    }
    outcome = {"distance": 900, "duration": 60, "star_rating": 5}
    values = {
        "rides": ride | outcome | dict.fromkeys(TRIP_COORDINATES, degrees(43.1)),
        "drivers": {
            "vehicle_year": 2010,
            "vehicle_color": "red",
            "rides": 2,
            "stars": 9,
        },
        "riders": {
            "student": 1,
            "home_lat": degrees(43.1),
            "home_lon": degrees(-101.3),
        },
        "access_logs": {"line": make_log_line(1, 1, playcount)},
        "posts": {"line": "{}"},
        "ride_routes": {"ride_id": "0", "step_id": "0", "distance": 5},
        "ride_reviews": {"ride_id": "0", "review": "fine"},
        "weather": {"cloudcover": 1},
        "score_requests": {"body": '{"distance": 1}'},
    }
    return {
        name: [row | values[name] for row in rows]
        for name, rows in make_key_only_tables(count).items()
    }


@pytest.mark.parametrize(
    "tables",
    [
        {},
        make_key_only_tables(20),
        make_constant_tables(1, playcount=3),
        make_constant_tables(60, playcount=0),
    ],
    ids=["no rows", "only keys", "one row", "all alike"],
)
def test_every_job_copes(spark, tmp_path, tables):
    folder = write_tables(tmp_path, files=2, **tables)

    def check(job):
        if sql := stated_sql(job):
            assert_matches_sql(job(spark, folder), folder, sql)
        else:
            assert not re.search(
                r"\b(nan|inf)\b", repr(collect_rows(job(spark, folder)))
            ), job.__name__

    map_concurrently(spark, check, all_jobs().values())
