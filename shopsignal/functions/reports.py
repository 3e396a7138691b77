"""Text formatting for ranking reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_join, format_string, lit, unix_seconds

from shopsignal.functions.times import to_local_time, format_time


@dataclass(frozen=True)
class ReportLabels:
    """Display labels for a report's ranking key and count."""

    key: str
    count: str


# Report consumers expect this layout. The labels translate to time, item ID, views and traffic.
SEPARATOR_LINE = "=" * 36
TIME_LABEL = "时间"
ITEM_LABELS = ReportLabels(key="商品 ID", count="浏览量")
URL_LABELS = ReportLabels(key="URL", count="流量")


def format_rank_line(
    rank: Column, key: Column, count: Column, labels: ReportLabels
) -> Column:
    """Format one report entry, including the trailing newline."""
    return format_string(
        "No%s:  %s=%s  %s=%s\n", rank, lit(labels.key), key, lit(labels.count), count
    )


def format_report(window_end: Column, rank_lines: Column, zone: str = "UTC") -> Column:
    """Format a full report: the window end in `zone` and the entries, between separator lines."""
    formatted_end = format_time(to_local_time(unix_seconds(window_end), zone))
    return format_string(
        f"{SEPARATOR_LINE}\n{TIME_LABEL}: %s.0\n%s{SEPARATOR_LINE}\n\n",
        formatted_end,
        array_join(rank_lines, ""),
    )
