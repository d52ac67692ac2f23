"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for a number of epochs. A document's virtual
finish time is the cumulative size of its queue through that document, divided by the source's
target. Sorting all documents by finish time interleaves the sources, so every prefix of the mix
matches the target proportions to within one document per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from placeledger.llm.running_totals import with_running_total
from placeledger.operators.skew import join_narrow
from placeledger.scratch import materialize, materialize_and_measure

_SAMPLING_ORDER = ("epoch", "lot", "size", "number")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `numbered` holds each input `row` with its id (`number`), source key (`queue`), shuffle key
    (`lot`) and `size`. `targets` has one row for each of the `n_sources` queues, and `schedule` has
    one row for each time a document is sampled.
    """

    numbered: DataFrame
    targets: DataFrame
    n_sources: int
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return each sampled `row` as a struct, once per `epoch` in which it is sampled.

        Sort by `position`, the total size of all preceding documents, to get the training order.
        """
        sampled = self.numbered.select("number", "row").join(self.schedule, "number")
        return sampled.select("position", "finish_time", "epoch", "row")

    def rows(self) -> DataFrame:
        """Return the sampled rows with their original columns, unordered to avoid a shuffle."""
        epochs = explode(array_repeat(lit(True), col("epochs").cast("int")))
        return self.usage().select("row", epochs).select("row.*")

    def usage(self) -> DataFrame:
        """Return each input `row` with `size`, `source_size`, `target` and sampled size (`taken`)."""
        # The mix samples a prefix of each queue, so its last sampled sort key determines how many
        # times each of its rows is used.
        cutoffs = self.schedule.groupBy("queue").agg(
            F.max(struct(*_SAMPLING_ORDER)).alias("end")
        )
        queues = self.targets.join(cutoffs, "queue", "left")
        last_epoch = col("end.epoch")
        sort_key = struct(
            last_epoch, _epoch_shuffle_key(last_epoch).alias("lot"), "size", "number"
        )
        epochs = zeroifnull(last_epoch + (sort_key <= col("end")).cast("bigint"))
        return join_narrow(self.numbered, queues, self.n_sources, "queue").select(
            "row",
            "size",
            "source_size",
            "target",
            (epochs * col("size")).alias("taken"),
            epochs.alias("epochs"),
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`) whose size is `budget_share` of their total `size`.

    The budget is allocated to sources by `weights` (`source`, `weight`). Each target is capped at
    `max_epochs` times the source's size; the excess is redistributed by weight, or dropped once all
    sources are capped. Documents are never split, and the last is included if at least half fits.

    A null source is treated like any other. Multiple weights for a source are summed, and sources
    without a positive weight and size are excluded. A null or negative size counts as 0; such
    documents are still queued but use no budget. Rows with duplicate or null ids are separate
    documents. The order depends only on ids, sizes and `seed`, with finish time ties broken by
    source. The `columns` are nested in a struct to avoid name collisions. Empty input produces an
    empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and budget_share must not be negative"
        )
    numbered, (total_size,) = materialize_and_measure(
        docs.select(
            monotonically_increasing_id().alias("number"),
            _source_join_key().alias("queue"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            xxhash64(lit(seed), "doc_id").alias("lot"),
            struct(*columns).alias("row"),
        ),
        zeroifnull(F.sum("size")),
    )
    budget = budget_share * total_size
    targets, n_sources = _allocate_budget(numbered, weights, budget, max_epochs)
    queued = (
        numbered.drop("row")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", _epoch_shuffle_key(col("epoch")))
    )
    queued = with_running_total(
        queued, "sent", col("size"), _SAMPLING_ORDER, within=["queue"]
    )
    finish_times = join_narrow(
        queued, targets.where("target > 0"), n_sources, "queue"
    ).select(
        (col("sent") / col("target")).alias("finish_time"), "queue", *_SAMPLING_ORDER
    )
    schedule = (
        with_running_total(finish_times, "mixed", col("size"), finish_times.columns)
        .where(col("mixed") - col("size") / 2 <= budget)
        .selectExpr(*finish_times.columns, "mixed - size AS position")
    )
    return MixPlan(numbered, targets, n_sources, schedule)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_total(sources, "rank", lit(1), [asc_nulls_last("source")])
    weight_idx = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(weight_cycle)), weight_idx).alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source")


def _epoch_shuffle_key(epoch: Column) -> Column:
    """Return a sort key that reshuffles each queue in every epoch."""
    return xxhash64("lot", epoch)


def _allocate_budget(
    numbered: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return the `source_size` and `target` of each `queue`, and the number of queues."""
    source_sizes = numbered.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key().alias("queue")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(source_sizes.join(source_weights, "queue", "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_size = max_epochs * col("source_size")
    # Water-filling: the size per unit of weight increases as more sources reach their cap.
    size_per_weight = 0.0
    while True:
        is_capped = size_per_weight * weight > max_size
        n_sources, capped_size, uncapped_weight = sources.agg(
            count("*"),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_size_per_weight = (
            (budget - capped_size) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            target = least(size_per_weight * weight, max_size.cast("double"))
            return (
                sources.select("queue", "source_size", target.alias("target")),
                n_sources,
            )
        size_per_weight = next_size_per_weight
