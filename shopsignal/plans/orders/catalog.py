"""Registry of the order queries."""

from shopsignal.plans.orders import live, monitoring, settlement

QUERIES = (
    live.order_timeout_job,
    live.order_status_upsert,
    settlement.order_outcomes_daily_carryover,
    settlement.order_outcomes_backfill,
    monitoring.order_outcomes_in_arrival_order,
    monitoring.unmatched_payments,
    monitoring.order_timeout_rate,
    monitoring.payment_outages,
    monitoring.open_order_backlog,
    monitoring.approx_pay_delay_quantiles,
)
