"""Built-in dataset specs, and spec lookup by name or path."""

import json
from importlib import resources
from pathlib import Path

from pyspark.sql import SparkSession

from snapdelta.errors import SpecError
from snapdelta.sources.filesystem import StoragePath
from snapdelta.spec import Dataset, parse_spec

BUILT_IN_SPECS = {"epa_aqs": "air_quality.json", "noaa": "weather.json"}


def load_spec_json(name_or_path: str, spark: SparkSession | None = None) -> dict:
    """Load spec JSON from a built-in dataset, a local file, or any storage accessible to `spark`."""
    is_built_in = name_or_path in BUILT_IN_SPECS
    spec_file = (
        resources.files(__name__) / BUILT_IN_SPECS[name_or_path]
        if is_built_in
        else Path(name_or_path)
    )
    if spec_file.is_file():
        return json.loads(spec_file.read_text(encoding="utf-8"))
    spark = spark or SparkSession.getActiveSession()
    if spark and StoragePath(spark, name_or_path).exists():
        return StoragePath(spark, name_or_path).read_record()
    raise SpecError(
        f"{name_or_path!r} is neither a spec file nor one of {', '.join(BUILT_IN_SPECS)}"
    )


def find_dataset(name_or_path: str, spark: SparkSession | None = None) -> Dataset:
    """Parse and validate the spec returned by `load_spec_json`."""
    return parse_spec(load_spec_json(name_or_path, spark))
