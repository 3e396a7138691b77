"""Queries that identify the clients generating the most traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_seconds

from shopsignal.functions.times import EVENT_TIME
from shopsignal.functions.windows import WINDOW_END
from shopsignal.operators.bursts import detect_bursts
from shopsignal.operators.contenders import RankingSpec
from shopsignal.operators.ranking import RANK, top_n
from shopsignal.operators.timeline import Timeline
from shopsignal.operators.windows import window_distinct, window_totals
from shopsignal.plans.traffic.log import URL_WINDOW, load_requests
from shopsignal.workspace import materialized

TOP_CLIENTS = 3
FLOOD_GAP = 2
FLOOD_MIN_REQUESTS = 5


def top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three IPs per sliding minute, with distinct URL count and traffic share."""
    requests = materialized(
        load_requests(spark, data_dir).select("ip", "url", EVENT_TIME)
    )
    candidates = RankingSpec(URL_WINDOW, "ip").shortlist(
        requests, count("*"), TOP_CLIENTS
    )
    counts = window_distinct(candidates, URL_WINDOW, ["ip"], "url", "urls")
    total_traffic = window_totals(requests, URL_WINDOW, [], {"traffic": count("*")})
    share = col("cnt") / col("traffic")
    return (
        top_n(counts, "ip", TOP_CLIENTS)
        .join(total_traffic, WINDOW_END)
        .select(WINDOW_END, RANK, "ip", "cnt", "urls", share.alias("share"))
    )


def request_bursts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first request and size of each burst of five or more requests from one IP."""
    requests = load_requests(spark, data_dir).select("seq", "ip", "url", EVENT_TIME)
    return detect_bursts(
        requests, Timeline(["ip"]), FLOOD_GAP, FLOOD_MIN_REQUESTS
    ).select(
        "first.seq",
        "ip",
        timestamp_seconds("first.event_time").alias("ts"),
        "first.url",
        col("size").alias("requests"),
    )
