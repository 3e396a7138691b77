"""Top-n rankings per group and per sliding window, with report formatting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from shopsignal.functions.reports import ReportLabels, format_rank_line, format_report
from shopsignal.functions.times import EVENT_TIME, floor_to_interval
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.contenders import RankingSpec
from shopsignal.operators.timeline import all_not_null
from shopsignal.operators.windows import count_rows, pane_totals, window_totals

RANK = "rank"
REPORT_SCHEMA = "window_end timestamp, report string"


def top_n(
    df: DataFrame,
    key: str,
    n: int,
    score_col: str = "cnt",
    per: Sequence[str] = (WINDOW_END,),
) -> DataFrame:
    """Return the `n` highest-scoring rows per group, with a 1-based `rank`.

    Ties are broken by ascending key. Spark applies the limit in each task before the shuffle, so
    groups can be arbitrarily large.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")
    rank_window = Window.partitionBy(*per).orderBy(desc(score_col), key)
    other_cols = [name for name in df.columns if name not in per]
    ranked = df.select(*per, row_number().over(rank_window).alias(RANK), *other_cols)
    return ranked.filter(col(RANK) <= n)


def sliding_top_n(
    events: DataFrame,
    window: SlidingWindow,
    key: str,
    n: int,
    measures: Mapping[str, Column] | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` keys per window as `window_end`, groups, `rank`, key and measures.

    Measures must be counts or sums of non-negative integers. Keys are ranked by the first measure,
    which defaults to the event count `cnt`. Events are scanned twice: once to find the candidate
    keys, and once to aggregate those keys per window.
    """
    measures = measures or count_rows()
    score_col = next(iter(measures))
    events = events.filter(all_not_null(*groups, key, EVENT_TIME))
    events = events.withColumn(
        EVENT_TIME, floor_to_interval(EVENT_TIME, window.panes.size)
    )
    spec = RankingSpec(window, key, groups)
    panes = spec.events_of(
        pane_totals(events, window, [*groups, key], measures),
        spec.top_contenders(events, measures[score_col], n),
    )
    totals = window_totals(
        panes, window, [*groups, key], {name: F.sum(name) for name in measures}
    )
    return top_n(
        totals.filter(col(score_col) > 0), key, n, score_col, [WINDOW_END, *groups]
    )


def format_ranking_reports(
    ranking: DataFrame, key: str, labels: ReportLabels, timezone: str = "UTC"
) -> DataFrame:
    """Format each window's ranking as text, returning `window_end` and `report`."""
    line = format_rank_line(col(RANK), col(key), col("cnt"), labels)
    entries = sort_array(collect_list(struct(RANK, line.alias("line"))))
    report = format_report(col(WINDOW_END), entries["line"], timezone)
    return ranking.groupBy(WINDOW_END).agg(report.alias("report"))
