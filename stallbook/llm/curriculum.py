"""Mix sources using weights that change during training, and sort the documents into training order.

Training time runs from 0 to 1. A source's schedule defines its weight at evenly spaced times, with linear
interpolation in between. The schedule's integral is the source's overall weight, which sets its target word count,
and its normalised cumulative integral (CDF) is the fraction of that target due by each time. Each source's documents
are read in a deterministic shuffled order, over several epochs if needed. A document's position is the inverse CDF
at its midpoint.

All logic uses DataFrame expressions. Neither sources nor documents are ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.frames import (
    bind_once,
    select_aliased,
    materialize,
    unwrap_rows,
    wrap_rows,
)
from stallbook.operators.joins import skew_join
from stallbook.operators.numbering import compute_prefix_sums
from stallbook.session import shuffle_partitions

# Maps a source's name and zero-based rank (code point order, nulls last) to its array of weights.
Schedules = Callable[[Column, Column], Column]

# Each source's shuffled order is split into at least this many slices per shuffle partition, summed independently.
_SLICES_PER_TASK = 4


def assign_round_robin(*schedules: Sequence[float]) -> Schedules:
    """Assign schedules to sources round-robin, in rank order."""
    return lambda _, rank: F.array(*map(_schedule_weights, schedules))[
        (rank % len(schedules)).cast("int")
    ]


def assign_by_source(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> Schedules:
    """Assign schedules by source name. Unlisted sources are excluded from the mix unless ``default`` is given."""
    return lambda source, _: F.coalesce(
        *(
            F.when(source.eqNullSafe(name), _schedule_weights(schedule))
            for name, schedule in schedules.items()
        ),
        _schedule_weights(default),
    )


@dataclass(frozen=True)
class Curriculum:
    """Data mixing configuration for documents with ``doc_id`` and ``source`` columns.

    A null source is treated as a separate source. Documents with a zero or null size are never sampled. Duplicate
    rows and null ids are treated as ordinary documents. A document that exceeds its source's remaining target is the
    last from that source; see ``whole_documents``. Ties in position are broken by id. Empty input gives empty output.
    Results are deterministic regardless of input partitioning. Other columns are passed through unless an output
    column has the same name.

    Attributes:
        budget: Size of the mix as a multiple of the corpus size.
        max_epochs: Cap on a source's contribution, as a multiple of its size. Any excess is redistributed to the
            other sources by weight.
        whole_documents: Include or drop a source's last document in full, whichever is closer to its target.
            Otherwise, take only the words needed to reach the rounded target.
    """

    schedules: Schedules
    budget: float = 1.0
    max_epochs: int = 3
    whole_documents: bool = False
    seed: int = 0

    def allocate(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return each document with its ``size``, its source's ``source_size`` and ``target``, and its allocation.

        ``turns`` lists the ``epoch``, ``words`` and ``position`` of each occurrence, and ``taken`` sums their words.
        """
        shuffle_key = F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(self.seed))
        slice_bits = (
            _SLICES_PER_TASK * shuffle_partitions(docs.sparkSession)
        ).bit_length()
        keys = {
            "source": F.struct(
                F.isnull("source").alias("is_null"), F.col("source").alias("name")
            ),
            "slice": F.shiftright(shuffle_key, 64 - slice_bits),
            "size": F.coalesce(size, F.lit(0)).cast("bigint"),
        }
        rows = wrap_rows(docs, draw=shuffle_key, **keys).join(
            self._slices(select_aliased(docs, **keys)), ["source", "slice"]
        )
        running_window = (
            Window.partitionBy("source", "slice")
            .orderBy("draw", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = rows.withColumn(
            "supplied",
            F.col("supplied") + F.sum("size").over(running_window) - F.col("size"),
        )
        occurrences = F.transform(
            F.sequence(F.lit(0), F.lit(self.max_epochs - 1)),
            lambda epoch: self._turn(epoch),
        )
        rows = rows.withColumn(
            "turns", F.filter(occurrences, lambda occurrence: occurrence.words > 0)
        )
        sampled_words = F.aggregate(
            "turns.words", F.lit(0).cast("bigint"), lambda total, words: total + words
        )
        return unwrap_rows(
            rows,
            size="size",
            source_size="source_size",
            target="target",
            taken=sampled_words,
            turns="turns",
        )

    def arrange(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return a row per document occurrence with ``epoch``, ``words`` and ``position``, range-sorted by position."""
        allocated = self.allocate(
            wrap_rows(docs, doc_id="doc_id", source="source", size=size), F.col("size")
        )
        occurrences = materialize(allocated.select("row", "doc_id", F.inline("turns")))
        return unwrap_rows(
            occurrences.orderBy("position", "doc_id"),
            epoch="epoch",
            words="words",
            position="position",
        )

    def _slices(self, docs: DataFrame) -> DataFrame:
        """Return each slice's word offset in its source (``supplied``), and the source's size, target and schedule."""
        sizes = materialize(
            docs.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        )
        slices = materialize(
            compute_prefix_sums(
                sizes, ["source", "slice"], {"before": F.col("words")}
            ).rows
        )
        sources = slices.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.min("before").alias("origin")
        )
        joined = skew_join(slices, self._targets(sources), ["source"], by=["slice"])
        word_offset = (F.col("before") - F.col("origin")).alias("supplied")
        return materialize(
            joined.select(
                "source",
                "slice",
                word_offset,
                "source_size",
                "target",
                "schedule",
                "areas",
            )
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the budget by water-filling: targets are proportional to weight, up to each source's cap.

        Sources saturate in a known order. For each source, assuming that exactly the preceding ones are saturated
        gives a lower bound on the words per unit of weight. The bound is tight for one source, so the maximum is exact.
        """
        ranked = compute_prefix_sums(sources, ["source"], {"rank": F.lit(1)}).rows
        scheduled = ranked.withColumn(
            "schedule", self.schedules(F.col("source.name"), F.col("rank"))
        )
        weighted = scheduled.withColumn(
            "areas", _cumulative_integral(F.col("schedule"))
        ).withColumns(
            {
                "weight": F.element_at("areas", -1),
                "most": self.max_epochs * F.col("source_size"),
            }
        )
        saturation_order = F.try_divide("most", "weight").asc_nulls_last()
        measures = {"most_before": F.col("most"), "weight_before": F.col("weight")}
        cumulative, totals = compute_prefix_sums(
            weighted, [saturation_order, "source"], measures
        )
        remaining_words = self.budget * totals["most_before"] / self.max_epochs - F.col(
            "most_before"
        )
        words_per_weight = F.try_divide(
            remaining_words, totals["weight_before"] - F.col("weight_before")
        )
        water_level = (
            cumulative.where("weight > 0").agg(F.max(words_per_weight)).first()[0]
            or 0.0
        )
        target = F.least(F.col("most").cast("double"), water_level * F.col("weight"))
        return cumulative.select(
            "source",
            "source_size",
            "origin",
            "schedule",
            "areas",
            target.alias("target"),
        )

    def _turn(self, epoch: Column) -> Column:
        size, target = F.col("size"), F.col("target")
        word_offset = epoch * F.col("source_size") + F.col("supplied")
        if self.whole_documents:
            words = F.when(word_offset + size / 2 < target, size).otherwise(0)
        else:
            words = F.least(size, F.round(target).cast("bigint") - word_offset)
        position = bind_once(
            (word_offset + words / 2) / target,
            partial(_inverse_cdf, F.col("schedule"), F.col("areas")),
        )
        return F.struct(
            epoch.alias("epoch"),
            words.alias("words"),
            F.when(words > 0, position).alias("position"),
        )


def _schedule_weights(schedule: Sequence[float]) -> Column:
    if min(schedule, default=-1) < 0:
        raise ValueError("a schedule needs at least one weight, and none below 0")
    return F.lit(
        [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    )


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate the schedule from time 0 to each of its points using the trapezoidal rule."""
    num_segments = F.size(schedule) - 1

    def append_area(areas: Column, segment: Column) -> Column:
        return F.array_append(
            areas,
            areas[segment]
            + (schedule[segment] + schedule[segment + 1]) / (2 * num_segments),
        )

    return F.aggregate(
        F.sequence(F.lit(0), num_segments - 1), F.array(F.lit(0.0)), append_area
    )


def _inverse_cdf(schedule: Column, areas: Column, share: Column) -> Column:
    """Return the time at which the schedule's integral reaches the positive fraction ``share`` of its total."""
    target_area = F.least(share, F.lit(1.0)) * F.element_at(areas, -1)
    num_segments = F.size(schedule) - 1

    def solve_in_segment(segment: Column) -> Column:
        intercept = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remainder = (target_area - areas[segment]) * num_segments
        # Solve intercept * x + slope * x^2 / 2 = remainder in a form that is also valid when the slope is zero.
        return (
            segment
            + 2
            * remainder
            / (
                intercept
                + F.sqrt(
                    F.greatest(
                        intercept * intercept + 2 * slope * remainder, F.lit(0.0)
                    )
                )
            )
        ) / num_segments

    return bind_once(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
