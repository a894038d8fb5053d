"""Job results and metric collection."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A job's output `rows`, output `folder`, summary metrics to log (`facts`), and pass/fail status."""

    rows: DataFrame
    folder: str | None = None
    facts: Mapping[str, object] = field(default_factory=dict)
    passed: bool = True

    def __post_init__(self) -> None:
        if self.folder or self.facts:
            level, status = (
                (logging.INFO, "passed")
                if self.passed
                else (logging.WARNING, "did not pass")
            )
            log.log(
                level,
                "The run %s, with its files in %s: %s",
                status,
                self.folder,
                dict(self.facts),
            )


def collect_metrics(df: DataFrame) -> dict[str, object]:
    """Collect a single-row DataFrame as a dict. Arrow keeps timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()[0]
