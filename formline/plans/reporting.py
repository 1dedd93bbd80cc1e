"""Collect and report job run metrics."""

import json
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from formline.sources import files

log = logging.getLogger(__name__)


class RunReport:
    """Collects metrics observed during a job's writes, without an extra scan, along with manually added metrics."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._observations: list[Observation] = []
        self._figures: dict[str, object] = {}

    def observe(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Return ``rows`` with an observation attached that computes ``aggregates`` on the first action."""
        self._observations.append(Observation())
        return rows.observe(
            self._observations[-1],
            *[value.alias(name) for name, value in aggregates.items()],
        )

    def add(self, **metrics: object) -> None:
        """Record precomputed metrics."""
        self._figures |= metrics

    def figures(self) -> dict[str, object]:
        """Return all metrics. Call this only after the observed DataFrames have been written."""
        return {
            name: value for obs in self._observations for name, value in obs.get.items()
        } | self._figures

    def write(self, folder: str) -> None:
        """Log the metrics and write them to ``report.json``."""
        content = json.dumps(self.figures(), ensure_ascii=False)
        log.info("%s: %s", folder, content)
        files.write_text(self._spark, f"{folder}/report.json", content)
