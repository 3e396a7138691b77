"""Persist order outcomes through a full backfill or incremental daily settlement."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shopsignal.functions.times import DAY, EVENT_TIME, utc_midnight_epoch, to_utc_date
from shopsignal.plans.orders.deadline import (
    CREATE,
    PAYMENT_DEADLINE,
    SUCCESS,
    TIMEOUT,
    load_orders,
    compute_order_outcomes,
    settle_time,
)
from shopsignal.sources.feeds import ORDER_EVENTS
from shopsignal.sources.tables import read_table, overwrite_dates
from shopsignal.workspace import cached, new_scratch_path

ONE_DAY = timedelta(days=1)

ORDER_OUTCOMES_SCHEMA = (
    "create_seq bigint, order_id bigint, create_time bigint, pay_seq bigint, "
    "delay_seconds bigint, outcome string"
)
SETTLED_ORDERS_SCHEMA = (
    "create_seq bigint, order_id bigint, create_time bigint, outcome string, settle_time bigint, "
    "settle_date date"
)
OPEN_ORDERS_SCHEMA = "seq bigint, order_id bigint, event_time bigint, open_date date"


@dataclass(frozen=True)
class OrderLedger:
    """Store of order outcomes by settlement date, with end-of-day snapshots of open orders.

    A run reads only the events in its date range and the previous day's open orders, so any
    date can be reprocessed without affecting the others.
    """

    folder: str
    deadline: int = PAYMENT_DEADLINE

    def __post_init__(self) -> None:
        if self.deadline > DAY:
            raise ValueError(
                "creates are carried for one night, so the deadline is a day at most"
            )

    def settle(self, events: DataFrame, first_date: date, last_date: date) -> None:
        """Settle orders from `first_date` to `last_date` inclusive, overwriting those dates."""
        in_date_range = col(EVENT_TIME).between(
            utc_midnight_epoch(first_date), utc_midnight_epoch(last_date) + DAY - 1
        )
        carryover_events = (
            self.open_creates(events.sparkSession)
            .filter(col("open_date") == first_date - ONE_DAY)
            .select("seq", "order_id", lit(CREATE).alias("event_type"), EVENT_TIME)
        )
        outcomes = (
            compute_order_outcomes(
                events.filter(in_date_range).unionByName(carryover_events),
                self.deadline,
            )
            .withColumn("settle_time", settle_time(self.deadline))
            .withColumn("settle_date", to_utc_date("settle_time"))
            .drop("pay_seq", "delay_seconds")
        )
        settled_in_range, opened_in_range = (
            col(column).between(first_date, last_date)
            for column in ("settle_date", "open_date")
        )
        with cached(outcomes):
            overwrite_dates(
                outcomes.filter(settled_in_range),
                self._settled,
                "settle_date",
                settled_in_range,
            )
            open_at_midnight = (
                outcomes.withColumn("open_date", to_utc_date("create_time"))
                .filter(opened_in_range & (col("settle_date") > col("open_date")))
                .withColumnsRenamed({"create_seq": "seq", "create_time": EVENT_TIME})
                .select("seq", "order_id", EVENT_TIME, "open_date")
            )
            overwrite_dates(open_at_midnight, self._open, "open_date", opened_in_range)

    def settled(self, spark: SparkSession) -> DataFrame:
        """Return all settled create events with their outcomes."""
        return read_table(spark, self._settled, SETTLED_ORDERS_SCHEMA)

    def open_creates(self, spark: SparkSession) -> DataFrame:
        """Return the create events that were still open at the end of each `open_date`."""
        return read_table(spark, self._open, OPEN_ORDERS_SCHEMA)

    def balance(self, spark: SparkSession) -> DataFrame:
        """Return daily counts, where carried_in + creates = successes + timeouts + carried_out."""
        origin = when(to_utc_date("create_time") < col("settle_date"), "carried_in")
        result = when(col("outcome") == SUCCESS, "successes").otherwise("timeouts")
        settled_entries = self.settled(spark).select(
            "settle_date", origin.otherwise("creates"), result
        )
        open_entries = self.open_creates(spark).select(
            "open_date", lit("creates"), lit("carried_out")
        )
        entries = settled_entries.union(open_entries).toDF(
            "run_date", "origin", "result"
        )
        return entries.groupBy("run_date").agg(
            *[
                count_if((col("origin") == name) | (col("result") == name)).alias(name)
                for name in (
                    "carried_in",
                    "creates",
                    "successes",
                    "timeouts",
                    "carried_out",
                )
            ]
        )

    @property
    def _settled(self) -> str:
        return f"{self.folder}/settled"

    @property
    def _open(self) -> str:
        return f"{self.folder}/open"


def settle_orders(
    spark: SparkSession,
    source: str,
    store: str,
    first_date: date,
    *,
    last_date: date | None = None,
    deadline: int = PAYMENT_DEADLINE,
) -> None:
    """Settle orders for a date or date range, carrying over the previous day's open orders."""
    events = ORDER_EVENTS.read(spark, source)
    OrderLedger(store, deadline).settle(events, first_date, last_date or first_date)


def backfill_order_outcomes(
    spark: SparkSession,
    source: str,
    table: str,
    timeout_table: str,
    *,
    deadline: int = PAYMENT_DEADLINE,
) -> None:
    """Recompute outcomes for the full history and overwrite the success and timeout tables."""
    outcomes = compute_order_outcomes(ORDER_EVENTS.read(spark, source), deadline)
    with cached(
        outcomes.withColumn("create_date", to_utc_date("create_time"))
    ) as dated_outcomes:
        for outcome, path in ((SUCCESS, table), (TIMEOUT, timeout_table)):
            overwrite_dates(
                dated_outcomes.filter(col("outcome") == outcome), path, "create_date"
            )


def order_outcomes_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return each create event with its outcome and next payment, if any."""
    tables = new_scratch_path(spark, "paid-orders"), new_scratch_path(
        spark, "timed-out-orders"
    )
    backfill_order_outcomes(spark, ORDER_EVENTS.path(data_dir), *tables)
    successes, timeouts = (
        read_table(spark, table, ORDER_OUTCOMES_SCHEMA) for table in tables
    )
    return successes.unionByName(timeouts)


def order_outcomes_daily_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ledger and return its daily balance.

    One run backfills all but the latest date. A second run processes that date and the
    following day, when the remaining open orders time out.
    """
    events = load_orders(spark, data_dir)
    ledger = OrderLedger(new_scratch_path(spark, "order-ledger"))
    min_date, max_date = events.agg(
        to_utc_date(F.min(EVENT_TIME)), to_utc_date(F.max(EVENT_TIME))
    ).first()
    if min_date != max_date:
        ledger.settle(events, min_date, max_date - ONE_DAY)
    if max_date:
        ledger.settle(events, max_date, max_date + ONE_DAY)
    return ledger.balance(spark)
