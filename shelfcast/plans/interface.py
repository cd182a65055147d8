"""A table analysis as a sequence of steps over one input DataFrame.

An analysis validates its settings before any data is read, prepares the
input, executes, and returns named result DataFrames.  Settings errors
raise at once; data errors surface at the first action that reads the
data.  :class:`InventoryScenario` is the inventory analysis.
"""

from __future__ import annotations

from typing import Any, Mapping, Protocol

from pyspark.sql import DataFrame

from shelfcast.config import ScenarioConfig
from shelfcast.operators import cleaning
from shelfcast.plans import scenario


class Analysis(Protocol):
    def validate(self) -> None: ...

    def prepare(self, df: DataFrame) -> DataFrame: ...

    def execute(self, prepared: DataFrame) -> dict[str, DataFrame]: ...


class InventoryScenario:
    """ABC/XYZ classes, forecasts and safety stock of a sales table."""

    def __init__(self, config: Mapping[str, Any] | ScenarioConfig):
        self.raw = config
        self.config: ScenarioConfig | None = config if isinstance(config, ScenarioConfig) else None

    def validate(self) -> None:
        if self.config is None:
            self.config = ScenarioConfig.from_dict(self.raw)

    def prepare(self, df: DataFrame) -> DataFrame:
        return cleaning.clean(cleaning.map_columns(df, self.config.mapping), self.config.fill_voids)

    def execute(self, prepared: DataFrame) -> dict[str, DataFrame]:
        frames, result = scenario.run_scenario(prepared, self.config)
        return {
            "analysis_table": frames.analysis_table(),
            "forecast_report": scenario.forecast_report(result),
            "summary": scenario.summary(frames),
        }


def run_analysis(df: DataFrame, analysis: Analysis) -> dict[str, DataFrame]:
    """Validate, prepare and execute ``analysis`` over ``df``."""
    analysis.validate()
    return analysis.execute(analysis.prepare(df))
