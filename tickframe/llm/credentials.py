"""Ownership-aware secret scanning. A credential shared by many owners is treated as a copied example, not a leak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import bind
from tickframe.llm.corpus import row_key, text_or_empty
from tickframe.llm.detectors import Detector, detect
from tickframe.llm.expressions import replace_spans
from tickframe.llm.joins import annotate, skew_aware_join
from tickframe.session import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_URL_CREDENTIALS_PATTERN = r"://[^\s:/@]++:([^\s:/@]++)@"

# Patterns that are always reported, regardless of ownership.
STRICT_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2),
        lambda value: F.length(value) >= 6,
        clues=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}"),
)

# Noisy patterns that are reported only if corpus-wide counts show the value is specific to its owner.
LOOSE_DETECTORS = (
    Detector(
        "prefixed",
        r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}",
        clues=("_", "xox", "AIza"),
    ),
    Detector(
        "url_login",
        _URL_CREDENTIALS_PATTERN,
        lambda match: F.regexp_extract(match, _URL_CREDENTIALS_PATTERN, 1),
        clues=("://",),
    ),
    Detector(
        "opaque",
        "[A-Za-z0-9+_-]{32,}",
        accepts=lambda x: x.rlike("[a-z]") & x.rlike("[A-Z]") & x.rlike("[0-9]"),
    ),
)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    max_owners: int = 2,
    max_repositories: int = 50,
    strict: Sequence[Detector] = STRICT_DETECTORS,
    loose: Sequence[Detector] = LOOSE_DETECTORS,
) -> DataFrame:
    """Add `findings` and `redacted_text` to every row. `repository` and `owner` are column names in `docs`.

    Findings are (start, rank, end, kind, verdict, n_repositories, n_owners), sorted by start and detector. Counts are
    per value across the whole corpus, and values are only ever shuffled as SHA-256 hashes. The verdict is:

    - `example` if the value has over `max_owners` owners, or multiple owners and over `max_repositories` repositories;
    - `placeholder` if the value matches a common placeholder or has too few distinct characters;
    - `live` otherwise. Only these are masked in `redacted_text`, and only these are reported for `loose` detectors.

    Null text has no findings and stays null. All null owners count as one owner, and likewise for repositories.
    Duplicate rows are counted once and get the same findings.
    Texts are scanned in full, empty input returns no rows, and existing columns with the output names are overwritten.
    """
    key = row_key(repository, owner)
    value = F.col("found.identity")
    candidates = materialize(
        docs.select(
            key.alias("key"),
            F.struct(owner).alias("owner"),
            F.struct(repository).alias("repository"),
            F.explode(detect(text_or_empty(), [*strict, *loose])).alias("found"),
        ).select(
            "key",
            "owner",
            "repository",
            *(f"found.{field}" for field in ("start", "rank", "end", "kind")),
            F.unhex(F.sha2(value, 256)).alias("digest"),
            _is_plausible_secret(value).alias("looks_live"),
        )
    )
    repo_counts = candidates.groupBy("digest", "owner").agg(
        F.count_distinct("repository").alias("held")
    )
    ownership = repo_counts.groupBy("digest").agg(
        F.sum("held").alias("n_repositories"), F.count("*").alias("n_owners")
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners > max_owners) | (
        (n_owners > 1) & (n_repositories > max_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        verdict.alias("verdict"),
        n_repositories,
        n_owners,
    )
    reported = skew_aware_join(candidates, ownership, "digest").filter(
        (F.col("rank") < len(strict)) | (verdict == "live")
    )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        live_findings = F.filter(findings, lambda x: x["verdict"] == "live")
        redacted = bind(
            live_findings,
            lambda spans: replace_spans(
                F.col("text"), spans, lambda span: F.lit("[SECRET]")
            ),
        )
        return {"findings": findings, "redacted_text": redacted}

    return annotate(
        docs,
        key,
        reported.groupBy("key").agg(F.sort_array(F.collect_set(finding))),
        build_output_columns,
    )


def _is_plausible_secret(value: Column) -> Column:
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    return (n_distinct_chars >= _MIN_DISTINCT_CHARACTERS) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )
