"""Graph queries over visitors' observed page-to-page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from shopsignal.functions.times import EVENT_TIME, MINUTE
from shopsignal.operators.graphs import (
    NODE,
    SOURCE,
    TARGET,
    shortest_path_lengths,
    page_rank,
)
from shopsignal.operators.sequences import find_transitions
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.traffic.log import is_get, is_static, load_requests, page_path
from shopsignal.workspace import broadcast_if_small, materialized

HOME_PAGE = "/"
# Inactivity timeout after which the next request starts a new session.
SESSION_GAP = 30 * MINUTE


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Return GET requests for pages, excluding static assets."""
    page_views = requests.filter(is_get() & ~is_static())
    return page_views.select("seq", "ip", EVENT_TIME, page_path().alias("page"))


def build_navigation_graph(page_views: DataFrame) -> DataFrame:
    """Aggregate page transitions into edges with their count (`moves`) and `mean_seconds`."""
    transitions = find_transitions(page_views, Timeline(["ip"]), "page", SESSION_GAP)
    return transitions.groupBy(SOURCE, TARGET).agg(
        count("*").alias("moves"), avg("seconds").alias("mean_seconds")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transition's count, mean duration and share of transitions from its source."""
    graph = materialized(
        build_navigation_graph(filter_page_requests(load_requests(spark, data_dir)))
    )
    outbound_totals = graph.groupBy(SOURCE).agg(F.sum("moves").alias("departures"))
    return graph.join(broadcast_if_small(outbound_totals), SOURCE).select(
        col(SOURCE).alias("from_page"),
        col(TARGET).alias("to_page"),
        "moves",
        (col("moves") / col("departures")).alias("share"),
        "mean_seconds",
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the navigation graph, weighted by transition count."""
    graph = build_navigation_graph(filter_page_requests(load_requests(spark, data_dir)))
    return page_rank(graph, "moves").withColumnRenamed(NODE, "page")


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's request count and fewest clicks from `HOME_PAGE` (null if unreachable)."""
    page_views = materialized(filter_page_requests(load_requests(spark, data_dir)))
    depths = shortest_path_lengths(build_navigation_graph(page_views), HOME_PAGE).toDF(
        "page", "depth"
    )
    return (
        page_views.groupBy("page")
        .agg(count("*").alias("requests"))
        .join(depths, "page", "left")
    )
