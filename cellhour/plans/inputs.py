"""The inputs every analysis job starts from, built lazily from one data folder.

Each property is a lazy DataFrame; nothing here runs a Spark job except the
small size check that decides whether the taxonomy lookup is broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellhour.operators import incidents as inc
from cellhour.operators import observations as obs
from cellhour.operators.taxonomy import categorize, taxonomy_lookup
from cellhour.settings import DEFAULT_HOURS, DEFAULT_TAXONOMY, DEFAULT_WINDOW, AnalysisWindow, use_utc
from cellhour.sources.tables import SourceTables


class AnalysisInputs:
    """Prepared incidents, decoded observations and a taxonomy lookup for one run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        window: AnalysisWindow = DEFAULT_WINDOW,
        hours: tuple[int, int] = DEFAULT_HOURS,
        taxonomy: str = DEFAULT_TAXONOMY,
    ):
        use_utc(spark)
        self.spark = spark
        self.tables = SourceTables(spark, data_dir)
        self.window = window
        self.hours = hours
        self.taxonomy = taxonomy

    @cached_property
    def incidents(self) -> DataFrame:
        return inc.prepare_incidents(self.tables.collisions, self.window, self.hours)

    def incidents_keeping(self, columns: list[str]) -> DataFrame:
        return inc.prepare_incidents(self.tables.collisions, self.window, self.hours, keep=columns)

    @cached_property
    def decoded(self) -> DataFrame:
        return obs.decode_weather_payloads(self.tables.weather_responses)

    @cached_property
    def lookup(self) -> DataFrame:
        return taxonomy_lookup(self.tables.code_taxonomy, self.taxonomy)

    @cached_property
    def cells(self) -> DataFrame:
        return inc.incident_cells(self.incidents)

    def everywhere(self, decoded: DataFrame) -> DataFrame:
        """Observations of ``decoded`` in the window and hours whose code the taxonomy lists, in any cell."""
        return categorize(obs.in_window_hours(decoded, self.window, self.hours), self.lookup, other=None)

    @cached_property
    def observed(self) -> DataFrame:
        """As ``observations``, in any cell; for counts that pick the cells afterwards."""
        return self.everywhere(self.decoded)

    @cached_property
    def observations(self) -> DataFrame:
        """Exposure observations: cell with an incident, window, hours, listed code."""
        return obs.of_cells(self.observed, self.cells)
