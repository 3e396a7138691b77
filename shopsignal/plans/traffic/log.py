"""Constants and helpers shared by the access log jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from shopsignal.functions.lines import access_events
from shopsignal.functions.times import MINUTE
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.ranking import sliding_top_n
from shopsignal.operators.windows import pane_totals
from shopsignal.sources.feeds import ACCESS_LINES
from shopsignal.workspace import materialized

URL_WINDOW = SlidingWindow(size=MINUTE, slide=5)
TOP_URLS = 3
# Web servers log a request when it finishes, so lines are up to this many seconds out of order.
LOG_WATERMARK_DELAY = 10

STATIC_PREFIX = "/static/"

URL_RANKING_SCHEMA = "window_end timestamp, rank int, url string, cnt bigint"


def is_get() -> Column:
    """Return a predicate matching requests whose method is exactly GET."""
    return col("method") == "GET"


def is_static() -> Column:
    """Return a predicate matching requests for static assets (stylesheets, scripts and images)."""
    return col("url").startswith(STATIC_PREFIX)


def page_path() -> Column:
    """Return the request URL without its query string."""
    return substring_index("url", "?", 1)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed requests from the stored access log, regardless of HTTP method."""
    return access_events(ACCESS_LINES.load(spark, data_dir))


def rank_hot_urls(
    requests: DataFrame, window: SlidingWindow = URL_WINDOW, top: int = TOP_URLS
) -> DataFrame:
    """Return the top URLs by GET request count in each window.

    The ranking scans its input twice, so counts are materialized first to avoid reparsing the log.
    """
    counts = materialized(pane_totals(requests.filter(is_get()), window, ["url"]))
    return sliding_top_n(counts, window, "url", top, {"cnt": F.sum("cnt")})
