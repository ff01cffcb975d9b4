"""Sources and sinks: the taxonomy JSON file and the CSV round trip."""

from __future__ import annotations

import json
import os
import tempfile

from cellhour.operators.taxonomy import taxonomy_lookup
from cellhour.sources.tables import read_taxonomy_json


def test_taxonomy_json_becomes_a_lookup(spark):
    folder = tempfile.mkdtemp(prefix="cellhour-taxonomy-")
    path = os.path.join(folder, "categories.json")
    with open(path, "w") as out:
        json.dump({"clear": [0, 1], "rain": [61, 63, 65], "empty": []}, out)
    rows = read_taxonomy_json(spark, path, "made_up")
    assert sorted((r["category"], list(r["codes"])) for r in rows.collect()) == [
        ("clear", [0, 1]),
        ("empty", []),
        ("rain", [61, 63, 65]),
    ]
    lookup = {r["weather_code"]: r["weather_category"] for r in taxonomy_lookup(rows, "made_up").collect()}
    assert lookup == {0: "clear", 1: "clear", 61: "rain", 63: "rain", 65: "rain"}
