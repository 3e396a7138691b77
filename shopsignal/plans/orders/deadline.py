"""Payment deadline rule: an order succeeds if its first payment after creation is on time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from shopsignal.functions.times import MINUTE
from shopsignal.operators.sequences import followed_by
from shopsignal.operators.timeline import Timeline
from shopsignal.sources.feeds import ORDER_EVENTS

BY_ORDER = Timeline(["order_id"], payload=())

# Exclusive bound: a payment exactly this long after order creation is late.
PAYMENT_DEADLINE = 15 * MINUTE

CREATE, PAY = "create", "pay"
SUCCESS, TIMEOUT = "success", "timeout"


def is_create() -> Column:
    """Return a predicate matching events whose type is exactly `create`."""
    return col("event_type") == CREATE


def is_payment() -> Column:
    """Return a predicate matching events whose type is exactly `pay`."""
    return col("event_type") == PAY


def outcome(paid_on_time: Column) -> Column:
    """Return `success` where the order was paid on time, otherwise `timeout`."""
    return when(paid_on_time, SUCCESS).otherwise(TIMEOUT)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored order events with a non-null order ID and event time."""
    return ORDER_EVENTS.load(spark, data_dir).filter(BY_ORDER.placed())


def compute_order_outcomes(
    events: DataFrame, deadline: int = PAYMENT_DEADLINE
) -> DataFrame:
    """Return one row per create event, with its first subsequent payment and its outcome."""
    return followed_by(events, BY_ORDER, is_create(), is_payment(), deadline).select(
        col("opening.seq").alias("create_seq"),
        "order_id",
        col("opening.event_time").alias("create_time"),
        col("closing.seq").alias("pay_seq"),
        (col("closing.event_time") - col("opening.event_time")).alias("delay_seconds"),
        outcome(col("in_time")).alias("outcome"),
    )


def settle_time(deadline: int = PAYMENT_DEADLINE) -> Column:
    """Return the earlier of the payment time and deadline for a `compute_order_outcomes` row."""
    return col("create_time") + least("delay_seconds", lit(deadline))
