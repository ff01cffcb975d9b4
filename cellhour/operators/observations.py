"""Weather responses decoded into hourly observations, and their cleaning.

A response body holds a year of one cell's weather as two parallel JSON arrays,
``hourly.time`` and ``hourly.weathercode``.  Decoding runs on the executors with
``from_json`` and ``inline``: a body is parsed once, arrays are zipped by position
and cut at the shorter one, and every row is tagged with the *requested* cell,
not the coordinates the service echoes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.functions.columns import in_hours, in_window, payload_timestamp
from cellhour.operators.sizing import shuffle_partitions, unsorted_partitions
from cellhour.operators.taxonomy import OTHER, categorize
from cellhour.settings import DEFAULT_HOURS, AnalysisWindow

REQUEST_KEY = ["latitude", "longitude", "start_date", "end_date"]

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    # Read as text, so one code written otherwise does not lose the response.
                    T.StructField("weathercode", T.ArrayType(T.StringType())),
                ]
            ),
        ),
    ]
)

CELL_HOUR = ["weather_latitude", "weather_longitude", "weather_timestamp"]
OBSERVATION_COLUMNS = ["weather_latitude", "weather_longitude", "weather_timestamp", "weather_code"]


def _braced(body) -> F.Column:
    """Whether a body starts and ends with braces, white space around them aside."""
    return body.rlike(r"^[ \t\r\n]*+\{") & body.rlike(r"\}[ \t\r\n]*+\z")


def _only_element(body) -> F.Column:
    """A body as the array that holds it: JSON functions stop after the first value, but
    within an array nothing may follow it."""
    return F.concat(F.lit("["), body, F.lit("]"))


def with_payload(responses: DataFrame) -> DataFrame:
    """Adds ``payload`` (the parsed body, null when it is not a JSON object) and
    ``usable``: status 200 with both hourly arrays present."""
    body = F.col("body")
    parsed = F.when(_braced(body), F.from_json(_only_element(body), T.ArrayType(PAYLOAD_SCHEMA)))
    # Later filters are not moved below a generator, so they do not parse the body again.
    rows = responses.select("*", F.explode(F.array(parsed)).alias("_values"))
    payload = F.when(F.size("_values") == 1, F.col("_values")[0])
    usable = (
        (F.col("http_status") == 200)
        & F.col("payload.hourly.time").isNotNull()
        & F.col("payload.hourly.weathercode").isNotNull()
    )
    return (
        rows.withColumn("payload", payload).withColumn("usable", F.coalesce(usable, F.lit(False))).drop("_values")
    )


def latest_usable_payloads(
    responses: DataFrame, partition_by: list[str] = REQUEST_KEY, partitions: int | None = None
) -> DataFrame:
    """Per request, the hourly arrays of its usable attempt with the latest
    ``requested_at`` (ties: larger ``response_id``).

    Usable attempts are shuffled by ``partition_by``, columns of the request, into
    ``partitions`` (by default as many as the session sets for shuffles) before the
    choice.  A payload is small in bytes but becomes thousands of
    hourly rows once exploded, so adaptive execution, which sizes partitions by
    the bytes it shuffles, would otherwise merge them all into one task; an
    explicit partition count is kept as it is, and the aggregate reuses it.

    Parsed, a body takes fifty times its bytes in the file.  A shuffle into many
    partitions holds its rows in memory, so the attempts are first spread over tasks
    that each parse a few.
    """
    partitions = partitions or shuffle_partitions(responses.sparkSession)
    answered = responses.where(F.col("http_status") == 200)
    spread = unsorted_partitions(responses.sparkSession)
    if partitions > spread:
        answered = answered.repartition(spread, "response_id")
    usable = with_payload(answered).where("usable").repartition(partitions, *partition_by)
    return usable.groupBy(*REQUEST_KEY).agg(
        F.max_by(
            F.struct(F.col("payload.hourly.time").alias("time"), F.col("payload.hourly.weathercode").alias("code")),
            F.struct("requested_at", "response_id"),
        ).alias("hourly"),
        F.max(F.struct("requested_at", "response_id")).alias("answered"),
    )


def _whole_number(text) -> F.Column:
    """The integer a JSON number stands for (``2`` and ``2.0`` alike), else null."""
    value = text.try_cast("double")
    return F.coalesce(text.try_cast("int"), F.when(value == F.floor(value), value.try_cast("int")))


def explode_hourly(payloads: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per (time, code) pair, paired by position and cut at the shorter
    array; unreadable times give no row.  ``keep_order`` keeps ``answered``, the
    (requested_at, response_id) of the response each row came from."""
    order = ["answered"] if keep_order else []
    time = F.col("hourly.time")
    code = F.col("hourly.code")
    pairs = F.slice(F.arrays_zip(time.alias("t"), code.alias("c")), 1, F.least(F.size(time), F.size(code)))
    rows = payloads.select(
        F.col("latitude").alias("weather_latitude"),
        F.col("longitude").alias("weather_longitude"),
        *order,
        F.inline(pairs),
    )
    return rows.select(
        "weather_latitude",
        "weather_longitude",
        payload_timestamp(F.col("t")).alias("weather_timestamp"),
        _whole_number(F.col("c")).alias("weather_code"),
        *order,
    ).where(F.col("weather_timestamp").isNotNull())


def decode_weather_payloads(responses: DataFrame) -> DataFrame:
    """Hourly observations of every request's latest usable response."""
    return explode_hourly(latest_usable_payloads(responses))


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Requests with no usable attempt, with their attempt count and last outcome."""
    marked = with_payload(responses)
    return (
        marked.groupBy(*REQUEST_KEY)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.col("usable").cast("int")).alias("_any_usable"),
            F.max_by(F.struct("http_status", "error"), F.struct("requested_at", "response_id")).alias("_last"),
        )
        .where(F.col("_any_usable") == 0)
        .select(
            *REQUEST_KEY,
            "attempts",
            F.col("_last.http_status").alias("last_status"),
            F.col("_last.error").alias("last_error"),
        )
    )


def answered_requests(responses: DataFrame) -> DataFrame:
    """Distinct requests that already have a usable attempt."""
    return with_payload(responses).where("usable").select(*REQUEST_KEY).distinct()


def payload_coordinate_drift(responses: DataFrame) -> DataFrame:
    """How far the coordinates a body reports lie from the requested cell."""
    body = F.col("body")
    # Quoted numbers are text; as variants they keep their JSON type.
    content = F.try_parse_json(body)
    lat, lon = F.try_variant_get(content, "$.latitude", "string"), F.try_variant_get(content, "$.longitude", "string")
    numeric = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
    unquoted = [F.schema_of_variant(F.try_variant_get(content, f"$.{n}", "variant")) != "STRING" for n in ("latitude", "longitude")]
    one_object = _braced(body) & (F.json_array_length(_only_element(body)) == 1)
    drift = responses.where(one_object).select(
        "response_id",
        "latitude",
        "longitude",
        F.when(lat.rlike(numeric) & unquoted[0], lat.cast("double")).alias("body_latitude"),
        F.when(lon.rlike(numeric) & unquoted[1], lon.cast("double")).alias("body_longitude"),
    )
    return drift.where(F.col("body_latitude").isNotNull() & F.col("body_longitude").isNotNull()).withColumn(
        "drift",
        F.greatest(
            F.abs(F.col("body_latitude") - F.col("latitude")), F.abs(F.col("body_longitude") - F.col("longitude"))
        ),
    )


def daytime_observations(observations: DataFrame, hours: tuple[int, int] = DEFAULT_HOURS) -> DataFrame:
    return observations.where(in_hours(F.col("weather_timestamp"), hours))


def categorize_codes(observations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Observations with the category of their code, ``other`` when unlisted or null."""
    return categorize(observations, lookup, other=OTHER).select(
        "weather_latitude", "weather_longitude", "weather_timestamp", "weather_code", "weather_category"
    )


def prepare_observations(
    observations: DataFrame, lookup: DataFrame, hours: tuple[int, int] = DEFAULT_HOURS
) -> DataFrame:
    """Daytime observations whose code the taxonomy lists, with its category."""
    return categorize(daytime_observations(observations, hours), lookup, other=None).select(
        "weather_latitude", "weather_longitude", "weather_timestamp", "weather_code", "weather_category"
    )


def unknown_weather_codes(daytime: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per unlisted code (null included), its observations and distinct cells."""
    codes = lookup.select(F.col("weather_code").alias("_listed"))
    unknown = daytime.join(codes, F.col("weather_code") == F.col("_listed"), "left_anti")
    return unknown.groupBy("weather_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("weather_latitude", "weather_longitude").alias("cells"),
    )


def in_window_hours(
    observations: DataFrame, window: AnalysisWindow, hours: tuple[int, int] = DEFAULT_HOURS
) -> DataFrame:
    """Observations at a daytime hour in the window."""
    day = F.to_date(F.col("weather_timestamp"))
    return observations.where(in_window(day, window) & in_hours(F.col("weather_timestamp"), hours))


def of_cells(observations: DataFrame, cells: DataFrame) -> DataFrame:
    """Observations of a cell with a prepared incident.

    ``cells`` holds (latitude_rounded, longitude_rounded).  It is joined with a
    left semi join, so an observation is never repeated; its size is one row per
    occupied grid cell, which adaptive execution broadcasts when small.
    """
    return observations.join(
        cells.select(
            F.col("latitude_rounded").alias("_cell_lat"), F.col("longitude_rounded").alias("_cell_lon")
        ),
        (F.col("weather_latitude") == F.col("_cell_lat")) & (F.col("weather_longitude") == F.col("_cell_lon")),
        "left_semi",
    )


def union_by_name(batches: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Concatenate observation batches by column name, repeats kept, with the
    declared types whatever order each batch lists its columns in."""
    names = [f.name for f in schema.fields]
    cast = [b.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) for b in batches]
    out = cast[0]
    for b in cast[1:]:
        out = out.unionByName(b)
    return out.select(*names)
