"""Regex-based detectors that locate PII and credentials in text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.llm.expressions import find_spans


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of sensitive data.

    `identity` normalizes a match of the Java regex `pattern` to the canonical value used to compare findings.
    Matches whose identity fails `accepts` are dropped without retrying a shorter match. `clues` is an optional
    substring prefilter: texts containing none of them are skipped, so every match must contain at least one.
    """

    kind: str
    pattern: str
    identity: Callable[[Column], Column] = lambda match: match
    accepts: Callable[[Column], Column] = lambda identity: F.lit(True)
    clues: tuple[str, ...] = ()


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all findings as an array of (start, rank, end, kind, identity). `rank` is the index in `detectors`."""

    def run_detector(rank: int, detector: Detector) -> Column:
        prefiltered = F.coalesce(
            *(F.when(text.contains(substring), text) for substring in detector.clues),
            F.lit(""),
        )
        findings = F.transform(
            find_spans(prefiltered if detector.clues else text, detector.pattern),
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(rank).alias("rank"),
                span["end"].alias("end"),
                F.lit(detector.kind).alias("kind"),
                detector.identity(span["value"]).alias("identity"),
            ),
        )
        return F.filter(findings, lambda finding: detector.accepts(finding["identity"]))

    return F.concat(
        *(run_detector(rank, detector) for rank, detector in enumerate(detectors))
    )
