"""Storage for a job's model artifacts and evaluation metrics."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dishledger.storage.folder import Folder
from dishledger.storage.scratch import make_scratch_path

log = logging.getLogger(__name__)


class ModelArtifactStore:
    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self._folder = Folder(spark, path or make_scratch_path(spark, "model"))

    def location(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet artifact and return a DataFrame backed by the saved files."""
        df.write.parquet(self.location(name))
        return self._spark.read.schema(df.schema).parquet(self.location(name))

    def load(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.location(name))

    def save_json(self, name: str, value: Any) -> None:
        self._folder.write_json(f"{name}.json", value)

    def load_json(self, name: str) -> Any:
        return self._folder.read_json(f"{name}.json")

    def report(self, **figures: float | None) -> None:
        self.save_json("quality", figures)
        log.info("%s: %s", self._folder.path, figures)
