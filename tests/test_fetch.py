"""The distributed weather fetch, driven by a made-up transport (no network):
retries, failure isolation, staging once and decoding the staged bodies."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from cellhour.operators import observations as obs
from cellhour.sources.fetch import fetch_weather, stage_fetched


class MadeUpTransport:
    """Answers for a made-up archive: cell (1, 1) is throttled once, then
    answers; cell (2, 2) never answers; every other cell answers at once.
    Codes follow a formula of the hour so the decoded rows can be checked."""

    def __call__(self, request: dict, attempt: int) -> tuple:
        lat, lon = request["latitude"], request["longitude"]
        if (lat, lon) == (2.0, 2.0):
            return None, None, "TimeoutError: made up"
        if (lat, lon) == (1.0, 1.0) and attempt == 1:
            return 429, "slow down", None
        times = [f"2019-01-01T{h:02d}:00" for h in range(24)]
        codes = [(h * 7 + int(lat)) % 100 for h in range(24)]
        body = {"latitude": lat + 0.02, "longitude": lon - 0.03, "hourly": {"time": times, "weathercode": codes[:20]}}
        return 200, json.dumps(body), None


def test_fetch_retries_isolates_failures_and_decodes(spark):
    requests = spark.createDataFrame(
        [(float(c), float(c), "2019-01-01", "2019-12-31") for c in (0, 1, 2, 3)],
        "latitude double, longitude double, start_date string, end_date string",
    )
    attempts = fetch_weather(requests, MadeUpTransport(), partitions=3, max_attempts=3, backoff=0.0)
    location = tempfile.mkdtemp(prefix="cellhour-fetch-") + "/attempts"
    stage_fetched(attempts, location, mode="overwrite")
    staged = spark.read.parquet(location)

    per_cell = {r["latitude"]: r["n"] for r in staged.groupBy("latitude").agg(F.count("*").alias("n")).collect()}
    assert per_cell == {0.0: 1, 1.0: 2, 2.0: 3, 3.0: 1}

    failures = obs.fetch_failures(staged).collect()
    assert [(r["latitude"], r["attempts"], r["last_status"]) for r in failures] == [(2.0, 3, None)]
    assert failures[0]["last_error"].startswith("TimeoutError")

    decoded = obs.decode_weather_payloads(staged)
    rows = decoded.collect()
    # 20 codes against 24 times: pairs stop at the shorter array.
    assert len(rows) == 3 * 20
    for r in rows:
        assert r["weather_code"] == (r["weather_timestamp"].hour * 7 + int(r["weather_latitude"])) % 100
        assert r["weather_longitude"] == r["weather_latitude"]
