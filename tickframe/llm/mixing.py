"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's virtual finish time is its source's
cumulative word count, including that document, divided by the source's target. When sorted by finish time, every
prefix of the mix contains the sources in their target proportions, so training can stop at any point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from tickframe.llm.totals import with_group_running_total, with_exclusive_prefix_sum
from tickframe.operators.ordering import with_rank
from tickframe.session import materialize, unique_name


@dataclass(frozen=True)
class Mix:
    """A weighted mix of `docs`.

    `members` has one row per input row: (row, key, source, size, source_size, target). `schedule` has one row
    for each time a document is sampled: (row, key, size, epoch, finish, position), where `position` is the number
    of words that precede it in the mix.
    """

    docs: DataFrame
    members: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) for each input row.

        `taken` is the number of words sampled from the row, including repeats.
        """
        sampled_words = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        rows = self.members.join(sampled_words, "row", "left").fillna({"taken": 0})
        return rows.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled occurrence and added `epoch` and `position` columns."""
        key_col = unique_name("key")
        row_num_col = unique_name("copy")
        keyed = self.docs.drop("epoch", "position").withColumn(
            key_col, row_key("source")
        )
        row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(F.lit(0)))
        deduped = keyed.withColumn(row_num_col, row_num).filter(F.col(row_num_col) == 1)
        return deduped.join(
            self.schedule.select(F.col("key").alias(key_col), "epoch", "position"),
            key_col,
        ).drop(key_col, row_num_col)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to the sources in code point order, nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    tolerance: float = 0.01,
    seed: int = 0,
) -> Mix:
    """Sample whole documents up to a budget of `share` times the corpus word count.

    `weights` has one (source, weight) row per source; sources without a positive weight are excluded. No document
    is sampled more than `max_epochs` times, and any budget a source cannot fill is redistributed by weight.

    The shuffled order changes only when a source would fall short by more than `tolerance` of its target: a long
    document needed to reach the target moves to the start of the last epoch, and one that does not fit is skipped
    in favour of shorter ones.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled. Duplicate rows
    are separate documents; rows with the same id, source and text are interchangeable. Ties are broken by source,
    id and text, so the mix is deterministic for a given `seed` regardless of input partitioning. Texts are never
    truncated, empty input produces an empty mix, and only the `epoch` and `position` columns are overwritten.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    queue_key = F.struct("source").alias("queue")
    doc_sizes = docs.select(
        row_key("source").alias("key"), queue_key, word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row", F.monotonically_increasing_id())
    )
    sources = materialize(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.select(queue_key, "weight"), "queue", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    target = _allocate_targets(sources, budget, max_epochs)
    epochs = F.ceil(target / F.greatest("source_size", F.lit(1))).cast("int")
    members = doc_sizes.join(
        sources.withColumns({"target": target, "epochs": epochs}), "queue"
    )

    samples = members.filter("size > 0 AND epochs > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, epochs - 1))")
    )
    words_without_sample = F.expr(
        "epochs * source_size - IF(epoch = epochs - 1, size, 0)"
    )
    is_optional = words_without_sample >= (1 - tolerance) * F.col("target")
    sort_key = F.struct(is_optional, F.xxhash64(F.lit(seed), "epoch", "key")).alias(
        "lot"
    )
    samples = _with_cumulative_words(
        samples.select("row", "key", "size", "epoch", "queue", "target", sort_key),
        tolerance,
    )
    samples = samples.select(
        "row", "key", "size", "epoch", F.expr("sent / target AS finish"), "queue"
    )
    schedule = with_exclusive_prefix_sum(
        samples, F.col("size"), ["finish", "queue"], "position"
    ).drop("queue")
    return Mix(
        docs,
        members.select("row", "key", "queue.source", "size", "source_size", "target"),
        schedule.filter(F.col("position") + F.col("size") / 2 <= budget),
    )


def _with_cumulative_words(samples: DataFrame, tolerance: float) -> DataFrame:
    """Add `sent`, the source's cumulative word count up to and including each sample.

    A queue is blocked if the sample that crosses its target starts more than `tolerance` short of it. Later samples
    that still fit then move up in shuffled order, and the rest are dropped. Only the moved samples are re-sorted.
    """
    pending = samples.withColumn("start", F.lit(0))
    completed = []
    while True:
        queued = with_group_running_total(
            pending, F.col("size"), "queue", ["epoch", "lot", "key", "row"], "sent"
        )
        queued = materialize(
            queued.withColumn("sent", F.expr("start + sent")).drop("start")
        )
        blocked_queues = materialize(
            queued.filter("sent > target")
            .groupBy("queue", "target")
            .agg(F.expr("min(sent - size) AS start"), F.min("size").alias("shortest"))
            .filter(
                (F.col("start") < (1 - tolerance) * F.col("target"))
                & F.expr("start + shortest <= target")
            )
            .select("queue", "start")
        )
        if blocked_queues.isEmpty():
            return reduce(DataFrame.unionByName, completed, queued)
        with_offsets = queued.join(blocked_queues, "queue", "left")
        completed.append(
            with_offsets.filter("sent <= target OR start IS NULL").drop("start")
        )
        pending = with_offsets.filter("sent > target AND start + size <= target").drop(
            "sent"
        )


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by water-filling: raise the words per unit weight until no more sources are exhausted."""
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = weight * words_per_weight > capacity
        aggregates = (
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        )
        n_exhausted, exhausted_words, remaining_weight = sources.agg(
            *aggregates
        ).first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            return F.least(weight * words_per_weight, capacity.cast("double"))
        words_per_weight = (budget - exhausted_words) / remaining_weight
        prev_n_exhausted = n_exhausted
