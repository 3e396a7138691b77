"""Payment monitoring: unmatched payments, outages, backlog and out-of-order event impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile,
    percentile_approx,
    sequence,
    session_window,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from shopsignal.functions.times import (
    EVENT_TIME,
    HOUR,
    MINUTE,
    floor_to_interval,
    add_seconds,
    to_utc_date,
)
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.arrival import TIME_SEEN, with_time_seen
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.windows import window_totals
from shopsignal.plans.orders.deadline import (
    BY_ORDER,
    PAY,
    PAYMENT_DEADLINE,
    SUCCESS,
    is_create,
    load_orders,
    compute_order_outcomes,
    outcome,
    is_payment,
    settle_time,
)
from shopsignal.workspace import measured

RATE_WINDOW = SlidingWindow(size=HOUR, slide=5 * MINUTE)

# A period is part of an outage if its timeouts reach OUTAGE_FACTOR times the expected count and
# exceed it by over OUTAGE_DEVIATIONS standard deviations, which avoids low-traffic false positives.
OUTAGE_PERIOD = 30 * MINUTE
OUTAGE_FACTOR = 2
OUTAGE_DEVIATIONS = 4
# At least this fraction of all periods is assumed to be healthy.
BASELINE_QUANTILE = 0.1

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each daily estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that complete no order, for refund as `no_create`, `repeat` or `late`."""
    events = load_orders(spark, data_dir).filter(is_create() | is_payment())
    event_time = col(EVENT_TIME)
    scanned = OrderedScan.fit(events, BY_ORDER).before(
        events,
        latest={
            "create_time": when(is_create(), event_time),
            "type_before": col("event_type"),
        },
    )
    reason = (
        when(isnull("create_time"), "no_create")
        .when(col("type_before") == PAY, "repeat")
        .when(event_time - col("create_time") >= PAYMENT_DEADLINE, "late")
    )
    return scanned.filter(is_payment() & reason.isNotNull()).select(
        col("seq").alias("pay_seq"),
        "order_id",
        event_time.alias("pay_time"),
        "create_time",
        reason.alias("reason"),
    )


def order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timeout rate of orders created in each sliding hour, to spot payment outages."""
    outcomes = compute_order_outcomes(load_orders(spark, data_dir))
    paid_on_time = col("outcome") == SUCCESS
    measures = {
        "creates": count("*"),
        "timeouts": count_if(~paid_on_time),
        "waited": F.sum(when(paid_on_time, col("delay_seconds")).otherwise(0)),
    }
    outcomes_by_create_time = outcomes.withColumnRenamed("create_time", EVENT_TIME)
    creates = col("creates")
    timeouts = col("timeouts")
    return window_totals(outcomes_by_create_time, RATE_WINDOW, [], measures).select(
        WINDOW_END,
        creates,
        timeouts,
        (timeouts / creates).alias("timeout_rate"),
        try_divide("waited", creates - timeouts).alias("mean_delay_seconds"),
    )


def payment_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of 30-minute periods with abnormally high timeout rates, with excess timeouts.

    Unpaid orders whose deadline is after the latest event are still pending and are excluded.
    The baseline timeout rate is pooled from periods consistent with the lowest-rate ones,
    so an outage is detected even if it spans most of the history.
    """
    events = load_orders(spark, data_dir)
    (max_event_time,) = events.agg(F.max(EVENT_TIME)).first()
    creates = col("creates")
    timeouts = col("timeouts")
    timed_out = col("outcome") != SUCCESS
    periods, metrics = measured(
        compute_order_outcomes(events)
        .filter(settle_time() <= lit(max_event_time))
        .groupBy(
            timestamp_seconds(floor_to_interval("create_time", OUTAGE_PERIOD)).alias(
                "period"
            )
        )
        .agg(count("*").alias("creates"), count_if(timed_out).alias("timeouts")),
        best_share=percentile((timeouts + 1) / (creates + 2), BASELINE_QUANTILE),
    )

    def is_anomalous(rate: Column) -> Column:
        expected_timeouts = creates * rate
        noise_margin = OUTAGE_DEVIATIONS * sqrt(expected_timeouts * (1 - rate))
        return (timeouts >= OUTAGE_FACTOR * expected_timeouts) & (
            timeouts > expected_timeouts + noise_margin
        )

    healthy_periods = periods.filter(
        ~is_anomalous(lit(metrics["best_share"]).cast("double"))
    )
    (pooled_rate,) = healthy_periods.agg(
        (F.sum(timeouts) + 1) / (F.sum(creates) + 2)
    ).first()
    baseline_rate = lit(pooled_rate).cast("double")
    return (
        periods.filter(is_anomalous(baseline_rate))
        .groupBy(session_window("period", f"{OUTAGE_PERIOD + 1} seconds"))
        .agg(
            F.min("period").alias("outage_start"),
            add_seconds(F.max("period"), OUTAGE_PERIOD).alias("outage_end"),
            F.sum(creates).alias("creates"),
            F.sum(timeouts).alias("timeouts"),
            (F.sum(timeouts) - F.sum(creates) * baseline_rate).alias("excess_timeouts"),
        )
        .drop("session_window")
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and maximum age of orders awaiting payment at each minute boundary."""
    open_intervals = (
        compute_order_outcomes(load_orders(spark, data_dir))
        .groupBy(
            floor_to_interval(col("create_time") + (MINUTE - 1), MINUTE).alias(
                "first_minute"
            ),
            floor_to_interval(settle_time() - 1, MINUTE).alias("last_minute"),
        )
        .agg(count("*").alias("creates"), F.min("create_time").alias("oldest"))
        .filter(col("first_minute") <= col("last_minute"))
    )
    minute = explode(sequence("first_minute", "last_minute", lit(MINUTE)))
    return (
        open_intervals.withColumn("minute", minute)
        .groupBy(timestamp_seconds("minute").alias("ts"))
        .agg(
            F.sum("creates").alias("open_orders"),
            F.max(col("minute") - col("oldest")).alias("oldest_age_seconds"),
        )
    )


def approx_pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile payment delay per day."""
    probabilities = list(DELAY_QUANTILES.values())
    quantiles = percentile_approx("delay_seconds", probabilities, QUANTILE_ACCURACY)
    return (
        compute_order_outcomes(load_orders(spark, data_dir))
        .filter(isnotnull("delay_seconds"))
        .groupBy(to_utc_date("create_time").alias("create_date"))
        .agg(
            count("*").alias("paid"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def order_outcomes_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each create event's outcome with and without dropping out-of-order events."""
    events = load_orders(spark, data_dir)
    event_time = col(EVENT_TIME)
    is_out_of_order = coalesce(event_time < col(TIME_SEEN), lit(False))
    scanned = OrderedScan.fit(events, BY_ORDER).after(
        with_time_seen(events).filter(is_create() | is_payment()),
        {
            "any_pay": when(is_payment(), event_time),
            "punctual_pay": when(is_payment() & ~is_out_of_order, event_time),
        },
    )
    live_outcome, full_outcome = (
        outcome(col(pay_time_col) - event_time < PAYMENT_DEADLINE)
        for pay_time_col in ("punctual_pay", "any_pay")
    )
    return scanned.filter(is_create()).select(
        col("seq").alias("create_seq"),
        "order_id",
        when(is_out_of_order, "dropped").otherwise(live_outcome).alias("live_outcome"),
        full_outcome.alias("full_outcome"),
    )
