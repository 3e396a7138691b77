"""Stored hot item rankings: backfills from the archive and incremental merges of new lines."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    unix_seconds,
    when,
)

from shopsignal.functions.lines import behavior_events
from shopsignal.functions.times import EVENT_TIME, to_utc_date
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.ranking import sliding_top_n
from shopsignal.operators.timeline import all_not_null
from shopsignal.operators.windows import pane_totals, window_totals
from shopsignal.plans.ingest.deliveries import (
    DELIVERY,
    EVENT_DATE,
    list_deliveries,
    input_delivery_name,
    find_previous_deliveries,
)
from shopsignal.plans.items.views import (
    ITEM_RANKING_SCHEMA,
    ITEM_WINDOW,
    TOP_ITEMS,
    VIEW,
    has_behavior,
    rank_hot_items,
    load_item_events,
)
from shopsignal.sources import files
from shopsignal.sources.feeds import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from shopsignal.sources.tables import (
    collect_partition_values,
    read_table,
    overwrite_partitions,
    upsert_windows,
)
from shopsignal.workspace import materialized, new_scratch_path

COUNTS_SCHEMA = (
    "item_id bigint, event_time bigint, cnt bigint, event_date date, delivery string"
)
MERGED_RANKING_SCHEMA = f"{ITEM_RANKING_SCHEMA}, added bigint"


@dataclass(frozen=True)
class HotItemStore:
    """File-based store of view counts and rankings, updated incrementally as deliveries arrive.

    Counts are stored per item, pane and delivery, at one twelfth the size of per-window counts.
    Each delivery overwrites only its own partitions, so an interrupted merge is safe to retry.
    """

    folder: str
    window: SlidingWindow = ITEM_WINDOW
    top: int = TOP_ITEMS

    def merge(self, events: DataFrame, delivery: str) -> None:
        """Merge a delivery's views and re-rank the affected windows, unless already merged."""
        self.merge_all(events.withColumn(DELIVERY, lit(delivery)), {delivery})

    def merge_all(
        self, events: DataFrame, deliveries: set[str], replace: bool = False
    ) -> None:
        """Merge all new deliveries from `events`, which must have a `delivery` column.

        With `replace`, retract the views of the previous delivery from the same path.
        """
        spark = events.sparkSession
        marker_dir = f"{self.folder}/merged"
        merged = {
            path.rpartition("/")[2]
            for path in files.glob_paths(spark, f"{marker_dir}/*")
        }
        pending = deliveries - merged
        superseded = find_previous_deliveries(deliveries, merged) if replace else set()
        if not pending:
            return
        views = events.filter(
            has_behavior(VIEW)
            & all_not_null("item_id", EVENT_TIME)
            & col(DELIVERY).isin(pending)
        )
        counts = pane_totals(views, self.window, ["item_id", DELIVERY])
        counts = counts.withColumn(EVENT_DATE, to_utc_date(EVENT_TIME))
        if superseded:
            # Keep zero-count rows so a retried merge can still find the windows to re-rank.
            retracted = self._counts(spark).filter(col(DELIVERY).isin(superseded))
            counts = counts.unionByName(
                materialized(retracted.withColumn("cnt", lit(0)))
            )
        overwrite_partitions(counts, f"{self.folder}/counts", EVENT_DATE, DELIVERY)
        affected_windows = materialized(self.windows_of(spark, pending | superseded))
        upsert_windows(
            self._ranked_again(affected_windows, pending), f"{self.folder}/rankings"
        )
        for delivery in pending:
            files.write_text_file(spark, f"{marker_dir}/{delivery}", "merged")

    def rankings(self, spark: SparkSession) -> DataFrame:
        """Read all rankings; `added` counts the item's views from the window's latest merge."""
        stored = read_table(spark, f"{self.folder}/rankings", MERGED_RANKING_SCHEMA)
        return stored.filter(isnotnull("rank"))

    def windows_of(self, spark: SparkSession, deliveries: Collection[str]) -> DataFrame:
        """Return the end times of windows that contain a view from any of the deliveries."""
        delivery_counts = self._counts(spark).filter(
            col(DELIVERY).isin(list(deliveries))
        )
        return window_totals(delivery_counts, self.window, []).select(WINDOW_END)

    def _counts(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, f"{self.folder}/counts", COUNTS_SCHEMA)

    def _ranked_again(
        self, affected_windows: DataFrame, new_deliveries: set[str]
    ) -> DataFrame:
        """Re-rank the affected windows; a window with no remaining views gets a row of nulls."""
        spark = affected_windows.sparkSession
        window_end = unix_seconds(WINDOW_END)
        window_dates = explode(
            sequence(
                to_utc_date(window_end - self.window.size), to_utc_date(window_end - 1)
            )
        )
        dates = collect_partition_values(
            affected_windows.select(window_dates.alias(EVENT_DATE)), EVENT_DATE
        )
        measures = {
            "cnt": F.sum("cnt"),
            "added": F.sum(
                when(col(DELIVERY).isin(new_deliveries), col("cnt")).otherwise(0)
            ),
        }
        pruned_counts = self._counts(spark).filter(col(EVENT_DATE).isin(dates))
        ranking = sliding_top_n(
            pruned_counts, self.window, "item_id", self.top, measures
        )
        return affected_windows.join(ranking, WINDOW_END, "left")


def backfill_hot_items(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
) -> None:
    """Upsert item rankings from a behavior archive, replacing the windows it covers."""
    upsert_windows(
        rank_hot_items(BEHAVIOR_EVENTS.read(spark, source), window, top), table
    )


def merge_behavior_file(
    spark: SparkSession,
    source: str,
    store: str,
    *,
    archive: str | None = None,
    replace: bool = False,
) -> None:
    """Merge raw behavior files into a hot item store, merging the typed `archive` first if given.

    Each file is merged once. A modified file is treated as a new delivery or, with `replace`, as a
    correction that supersedes the previous version.
    """
    item_store = HotItemStore(store)
    if archive:
        events = BEHAVIOR_EVENTS.read(spark, archive).withColumn(
            DELIVERY, input_delivery_name()
        )
        item_store.merge_all(events, list_deliveries(spark, archive))
    lines = BEHAVIOR_LINES.lines(spark, source, delivery=input_delivery_name())
    item_store.merge_all(
        behavior_events(lines), list_deliveries(spark, source), replace
    )


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three most viewed items per sliding hour and return the resulting table."""
    table = new_scratch_path(spark, "hot-items")
    backfill_hot_items(spark, BEHAVIOR_EVENTS.path(data_dir), table)
    return read_table(spark, table, ITEM_RANKING_SCHEMA)


def hot_items_merge_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new file on top of the archive and return the affected windows' rankings."""
    store = HotItemStore(new_scratch_path(spark, "hot-items"))
    source = BEHAVIOR_LINES.path(data_dir)
    merge_behavior_file(
        spark, source, store.folder, archive=BEHAVIOR_EVENTS.path(data_dir)
    )
    affected_windows = store.windows_of(spark, list_deliveries(spark, source))
    return store.rankings(spark).join(affected_windows, WINDOW_END, "left_semi")


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in each one-hour sliding window."""
    return window_totals(
        load_item_events(spark, data_dir, VIEW), ITEM_WINDOW, ["item_id"]
    )
