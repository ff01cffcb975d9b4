"""Distributed fetch of hourly weather from a remote archive service.

Requests (one per cell and window) are spread over ``partitions`` tasks, which
caps how many run at once; each task calls the transport for its requests with
a timeout and a bounded number of retries, and emits one row per attempt with
the raw status, body and error.  Nothing is decoded here and nothing passes
through the driver.  The attempts should be written to a table once (see
:func:`stage_fetched`) and decoded from there: Spark may re-run a task, and
every repeated action on an unstaged fetch would repeat its requests.

The transport is any picklable callable ``(request: dict, attempt: int) ->
(status, body, error)``; :class:`HttpTransport` is the real one.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Statuses worth another try: throttling and server-side failures.
RETRY_STATUSES = (429, 500, 502, 503, 504)

Transport = Callable[[dict, int], tuple]


def is_answer(status: int | None, body: str | None) -> bool:
    """Whether an attempt ends its request: a final refusal, or hourly arrays that can be read.

    The service sometimes answers 200 with an error page or a cut-off body.
    """
    if status is None or status in RETRY_STATUSES:
        return False
    if status != 200:
        return True
    try:
        hourly = json.loads(body or "")["hourly"]
        return isinstance(hourly["time"], list) and isinstance(hourly["weathercode"], list)
    except (ValueError, KeyError, TypeError):
        return False


class HttpTransport:
    """GET ``base_url`` with the request as query parameters and
    ``hourly=weathercode``; returns (status, body, error)."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, request: dict, attempt: int) -> tuple:
        params = {
            "latitude": request["latitude"],
            "longitude": request["longitude"],
            "start_date": request["start_date"],
            "end_date": request["end_date"],
            "hourly": "weathercode",
        }
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None
        except Exception as exc:  # the run goes on; the failure becomes a row
            return None, None, f"{type(exc).__name__}: {exc}"


def _attempts(transport: Transport, max_attempts: int, backoff: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            # One request's bodies are held at a time.
            for request in requests.to_dict("records"):
                rows = []
                for attempt in range(1, max_attempts + 1):
                    sent = pd.Timestamp.now(tz="UTC")
                    status, body, error = transport(request, attempt)
                    rows.append({**request, "requested_at": sent, "attempt": attempt,
                                 "http_status": status, "body": body, "error": error})
                    if is_answer(status, body):
                        break
                    if attempt < max_attempts and backoff > 0:
                        time.sleep(backoff * 2 ** (attempt - 1))
                out = pd.DataFrame(rows, columns=ATTEMPT_SCHEMA.fieldNames())
                out["attempt"] = out["attempt"].astype("Int32")
                out["http_status"] = out["http_status"].astype("Int32")
                yield out

    return fetch


def fetch_weather(
    requests: DataFrame,
    transport: Transport,
    partitions: int = 8,
    max_attempts: int = 3,
    backoff: float = 1.0,
) -> DataFrame:
    """One row per attempt for each request (latitude, longitude, start_date, end_date)."""
    spread = requests.select("latitude", "longitude", "start_date", "end_date").repartition(partitions)
    attempts = spread.mapInPandas(_attempts(transport, max_attempts, backoff), ATTEMPT_SCHEMA)
    return attempts.withColumn(
        "response_id", F.xxhash64("latitude", "longitude", "start_date", "end_date", "attempt", "requested_at")
    )


def stage_fetched(attempts: DataFrame, location: str, mode: str = "append") -> None:
    """Write fetched attempts once; later jobs decode the stored bodies."""
    attempts.write.mode(mode).parquet(location)
