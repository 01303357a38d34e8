"""Reports that track videos across consecutive polls of a chart.

A poll is one fetch of a chart. Successive polls count as consecutive regardless of the time
between them, so a missed fetch is not treated as a video leaving the chart.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trendweir.functions.numbers import log_bucket
from trendweir.operators.folds import Fold, max_fold, min_fold, total
from trendweir.operators.joins import LookupTable, as_of_join
from trendweir.operators.rows import filter_not_null
from trendweir.operators.windows import Series, apply_over_time, time_sliced_series
from trendweir.schemas import FETCH_ORDER

_POLL_KEYS = ("chart_id", "fetched_at")
_ENTRY_KEYS = ("chart_id", "video_id")


def find_streaks(trending: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive polls on a chart, with length and best position."""
    positions = _track_positions(trending, before={"earlier_entries": total(lit(1))})
    # Gaps and islands: the number of polls a video has missed so far is constant within a streak.
    missed_polls = (col("poll_no") - col("earlier_entries")).alias("missed")
    streaks = positions.groupBy(*_ENTRY_KEYS, missed_polls).agg(
        F.min("fetched_at").alias("entered_at"),
        F.max("fetched_at").alias("last_seen_at"),
        count("*").alias("polls"),
        F.min("slot").alias("best_slot"),
        bool_or(col("next_poll_at").isNull()).alias("still_listed"),
    )
    return streaks.drop("missed")


def estimate_survival_curve(trending: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of chart streaks, with duration measured in polls.

    A streak still ongoing at its n-th poll is right-censored: it has survived n - 1 polls, but
    its outcome at n is unknown, so it counts as neither an exit nor a survivor at that step.
    """
    length_counts = (
        find_streaks(trending)
        .groupBy("polls")
        .agg(
            count_if(~col("still_listed")).alias("ended"),
            count_if("still_listed").alias("ongoing"),
        )
    )
    series = Series([], ["polls"], log_bucket(col("polls"), 2**4))
    streak_count = col("ended") + col("ongoing")
    risk_table = series.running(length_counts, after={"longer": total(streak_count)})
    risk_table = risk_table.withColumn("at_risk", col("longer") + streak_count)
    step_survival = 1 - zeroifnull(try_divide("ended", col("at_risk") - col("ongoing")))
    with_log_survival = series.running(
        risk_table, before={"log_so_far": total(log(step_survival))}
    )
    survival = (exp("log_so_far") * step_survival).alias("survival")
    return with_log_survival.select("polls", "at_risk", "ended", "ongoing", survival)


def compute_rank_changes(trending: DataFrame) -> DataFrame:
    """Classify each video's movement since the previous poll: new, back, up, down, same or out."""
    positions = _track_positions(
        trending,
        before={"last_entry": max_fold(struct("poll_no", "slot"))},
        after={"next_entry_at": min_fold(col("fetched_at"))},
    )
    slot = col("slot")
    in_previous_poll = col("last_entry.poll_no") == col("poll_no") - 1
    previous_slot = when(in_previous_poll, col("last_entry.slot"))
    movement = (
        when(col("last_entry").isNull(), "new")
        .when(~in_previous_poll, "back")
        .when(slot < previous_slot, "up")
        .when(slot > previous_slot, "down")
        .otherwise("same")
    )
    exits_chart = ~col("next_entry_at").eqNullSafe(col("next_poll_at"))
    events = array(
        when(
            col("poll_no") > 0,
            _movement_struct("fetched_at", slot, previous_slot, movement),
        ),
        when(
            exits_chart, _movement_struct("next_poll_at", lit(None), slot, lit("out"))
        ),
    )
    changes = filter_not_null(
        positions.select(*_ENTRY_KEYS, inline(events)), ["movement"]
    )
    return changes.select(
        "chart_id", "fetched_at", "video_id", "slot", "previous_slot", "movement"
    )


def with_authors_as_of(trending: DataFrame, videos: DataFrame) -> DataFrame:
    """Join each chart record to its video's latest author in search results as of `fetched_at`."""
    records = trending.select("batch_id", "slot", "video_id", "fetched_at").distinct()
    author_history = filter_not_null(videos, ["author"]).select(
        "video_id", *FETCH_ORDER, "author"
    )
    return as_of_join(records, author_history, ["video_id"], "fetched_at").select(
        *records.columns,
        "match.author",
        col("match.fetched_at").alias("author_seen_at")
    )


def _track_positions(trending: DataFrame, **folds: Mapping[str, Fold]) -> DataFrame:
    """Return each video's position per poll, with aggregates over its other polls of that chart."""
    numbered_polls = time_sliced_series(["chart_id"], "fetched_at").running(
        trending.select(*_POLL_KEYS).distinct(),
        before={"poll_no": total(lit(1))},
        after={"next_poll_at": min_fold(col("fetched_at"))},
    )
    poll_lookup = LookupTable(numbered_polls, _POLL_KEYS)

    def aggregate_positions(records: DataFrame, series: Series) -> DataFrame:
        positions = records.groupBy(*_POLL_KEYS, "video_id").agg(
            F.min("slot").alias("slot")
        )
        return series.running(poll_lookup.attach_to(positions), **folds)

    return apply_over_time(
        filter_not_null(trending, ["video_id"]),
        _ENTRY_KEYS,
        "fetched_at",
        aggregate_positions,
    )


def _movement_struct(
    time_column: str, slot: Column, previous_slot: Column, movement: Column
) -> Column:
    return struct(
        col(time_column).alias("fetched_at"),
        slot.alias("slot"),
        previous_slot.alias("previous_slot"),
        movement.alias("movement"),
    )
