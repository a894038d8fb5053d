"""Rule-based quality filtering. Threshold rules compile to a single projection, with no shuffle or Python UDF."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import bind
from tickframe.llm.corpus import WORD_PATTERN, text_or_empty
from tickframe.llm.expressions import with_fields


class Rule(NamedTuple):
    """Inclusive bounds on a metric, enforced only for texts with at least `min_words` words."""

    measure: str
    at_least: float = -math.inf
    at_most: float = math.inf
    min_words: int = 0


# Maps each ratio to its (numerator, denominator). A rule can reference a ratio or any of these counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

RULES = (
    Rule("n_words", at_least=10),
    Rule("mean_word_length", at_least=2, at_most=12),
    Rule("symbol_ratio", at_most=0.1),
    Rule("stop_word_ratio", at_least=0.02, min_words=50),
    Rule("capital_ratio", at_most=0.5),
    Rule("repeat_word_ratio", at_most=0.2),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.3, min_words=50),
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be have".split(),
    *"der die das und zu den von mit ist nicht ein eine sich auf".split(),
    *"le la les de des et un une du est pour dans qui".split(),
    *"el los las y en que del se por con para una".split(),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    window: int = 5,
) -> DataFrame:
    """Add the count columns used by `RATIOS`, `failed_rules` (the out-of-bounds metrics) and `kept` to every row.

    Line counts ignore lines without words. `n_repeat_words` counts the words covered by any n-gram of `window` words
    that occurs more than once in the text. Null text is treated as empty, and a 0/0 ratio evaluates to 0. Rows are
    evaluated independently, so duplicate rows get the same result.
    Texts are never truncated, empty input produces empty output, and existing output columns are overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        def fails(rule: Rule) -> Column:
            if rule.measure in RATIOS:
                numerator, denominator = RATIOS[rule.measure]
                value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            else:
                value = counts[rule.measure]
            return (counts["n_words"] >= rule.min_words) & ~value.between(
                rule.at_least, rule.at_most
            )

        failed = F.array_compact(
            F.array(*(F.when(fails(rule), rule.measure) for rule in rules)).cast(
                "array<string>"
            )
        )
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return with_fields(
        docs, bind(_text_counts(text_or_empty(), stop_words, window), evaluate_rules)
    )


def _text_counts(text: Column, stop_words: Sequence[str], window: int) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _repeated_words(words, window),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(
                    lines, lambda line: F.right(line, F.lit(8)).rlike(r"(\.{3}|…)\s*$")
                )
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        all_words,
        lambda words: bind(all_lines, lambda lines: build_counts(words, lines)),
    )


def _repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared as strings."""

    def hash_ngram(first_word: Column, start: Column) -> Column:
        return F.xxhash64(
            first_word, *(F.get(words, start + n) for n in range(1, window))
        )

    def extract_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, window)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(window)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated(hashes: Column) -> Column:
        # Pack 32 hash bits (high) and the start index (low) into one key, since integers sort faster than structs.
        packed_keys = F.transform(
            hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 32) + start
        )
        candidates = F.transform(
            _filter_duplicate_keys(packed_keys, lambda key: F.shiftright(key, 32)),
            extract_ngram,
        )
        starts = F.sort_array(
            _filter_duplicate_keys(candidates, lambda candidate: candidate["phrase"])[
                "start"
            ]
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            bind(starts, count_covered),
        ).otherwise(0)

    ngram_hashes = F.transform(
        F.slice(words, 1, F.size(words) - window + 1), hash_ngram
    )
    return F.when(F.size(words) > window, bind(ngram_hashes, count_repeated)).otherwise(
        0
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries with equal keys must be adjacent once sorted."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(F.get(ordered, i + n)) for n in (-1, 1))
            ),
        )

    return bind(F.sort_array(entries), keep_duplicates)
