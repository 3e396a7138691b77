"""Account takeover risk scoring, trained on labels from the support team's account reviews.

The model uses two groups of features: the account's own login activity, and the reputation,
across all accounts, of the IP addresses that successfully logged in to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    isnotnull,
    log1p,
    signum,
    struct,
    when,
)

from shopsignal.functions.times import EVENT_TIME, MINUTE
from shopsignal.operators.learning import fit_logistic
from shopsignal.operators.scans import OrderedScan
from shopsignal.plans.logins.alerts import BY_USER, is_failure, has_ip, is_success
from shopsignal.sources.feeds import ACCOUNT_REVIEWS, LOGIN_EVENTS
from shopsignal.workspace import broadcast_if_small, materialized

# Accounts whose ID is divisible by this are scored but held out of training, for model evaluation.
HOLDOUT_MODULUS = 3
REG_PARAM = 0.03

# Humans need more than this many seconds to retype a password; bots do not.
MIN_TYPING_SECONDS = 4
BRUTE_FORCE_MIN_FAILURES = 3
# Additive smoothing: per-IP rates assume this many extra benign attempts.
PRIOR_ATTEMPTS = 2


def build_account_features(logins: DataFrame) -> DataFrame:
    """Return one row per account with its `user_id` and takeover risk features."""
    account_ip_stats = materialized(
        _aggregate_by_account_and_ip(logins.filter(isnotnull("user_id")))
    )
    failures = col("failures")
    successes = col("successes")
    has_success_from_ip = (successes > 0) & has_ip()
    is_suspicious_ip = col("ip_failures") >= BRUTE_FORCE_MIN_FAILURES * col(
        "ip_successes"
    )
    counts = {
        name: F.sum(name) for name in account_ip_stats.drop("user_id", "ip").columns
    } | {
        "addresses": count_if(has_ip()),
        "entries": count_if(has_success_from_ip),
        "forced_entries": count_if(
            has_success_from_ip & (failures >= BRUTE_FORCE_MIN_FAILURES * successes)
        ),
        "hostile_entries": count_if(has_success_from_ip & is_suspicious_ip),
        "shared_entries": count_if(has_success_from_ip & (col("ip_accounts") > 1)),
    }
    smoothed_attempts = col("ip_failures") + col("ip_successes") + PRIOR_ATTEMPTS
    ip_rates = {
        "failing": col("ip_failures") / smoothed_attempts,
        "failing_elsewhere": (col("ip_failures") - failures)
        / (smoothed_attempts - failures - successes),
        "switching": col("ip_switches") / smoothed_attempts,
        "repelled": col("ip_repelled") / (col("ip_accounts") + 1),
    }
    return (
        account_ip_stats.join(
            broadcast_if_small(_aggregate_by_ip(account_ip_stats)), "ip", "left"
        )
        .groupBy("user_id")
        .agg(
            *[log1p(count).alias(f"log_{name}") for name, count in counts.items()],
            *[signum(count).alias(f"any_{name}") for name, count in counts.items()],
            *[
                F.max(when(has_success_from_ip, rate).otherwise(0.0)).alias(
                    f"worst_{name}"
                )
                for name, rate in ip_rates.items()
            ],
        )
    )


def score_accounts(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Train the model and return each account's `label` (if any), `held_out` flag and `risk`.

    If an account has conflicting reviews, it is labeled as compromised.
    """
    account_features = materialized(build_account_features(logins))
    feature_cols = {
        name: col(name) for name in account_features.drop("user_id").columns
    }
    labels = reviews.groupBy("user_id").agg(F.max("compromised").alias("label"))
    is_holdout = col("user_id") % HOLDOUT_MODULUS == 0
    training_data = account_features.join(
        labels.filter(isnotnull("label") & ~is_holdout), "user_id"
    )
    model = fit_logistic(training_data, feature_cols, "label", REG_PARAM)
    return account_features.join(labels, "user_id", "left").select(
        "user_id",
        "label",
        is_holdout.alias("held_out"),
        model.probability(feature_cols).alias("risk"),
    )


def account_takeover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the takeover probability of every account with at least one login attempt."""
    return score_accounts(
        LOGIN_EVENTS.load(spark, data_dir), ACCOUNT_REVIEWS.load(spark, data_dir)
    )


def _aggregate_by_account_and_ip(logins: DataFrame) -> DataFrame:
    """Count login attempts per account and IP, by outcome and by pattern of preceding failures."""
    valid_logins = logins.filter(BY_USER.placed())
    event_time = col(EVENT_TIME)
    lag_cols = [f"failure_{offset}" for offset in range(BRUTE_FORCE_MIN_FAILURES)]
    lagged_logins = OrderedScan.fit(valid_logins, BY_USER).previous(
        valid_logins, when(is_failure(), struct(event_time, "ip")), lag_cols
    )
    seconds_since_failure = event_time - col(lag_cols[0])[EVENT_TIME]
    is_rapid_retry = seconds_since_failure < MIN_TYPING_SECONDS
    is_ip_switch = (seconds_since_failure < MINUTE) & (
        col("ip") != col(lag_cols[0])["ip"]
    )
    follows_failures = forall(
        array(*lag_cols), lambda event: event_time - event[EVENT_TIME] < MINUTE
    )
    count_conditions = {
        "failures": is_failure(),
        "successes": is_success(),
        "quick_failures": is_failure() & is_rapid_retry,
        "quick_successes": is_success() & is_rapid_retry,
        "switched_failures": is_failure() & is_ip_switch,
        "switched_successes": is_success() & is_ip_switch,
        "guessed": is_success() & follows_failures,
    }
    return (
        lagged_logins.unionByName(
            logins.filter(event_time.isNull()), allowMissingColumns=True
        )
        .groupBy("user_id", "ip")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )


def _aggregate_by_ip(account_ip_stats: DataFrame) -> DataFrame:
    """Count each IP's login attempts, accounts attempted, and accounts it never logged in to."""
    return (
        account_ip_stats.filter(has_ip())
        .groupBy("ip")
        .agg(
            F.sum("failures").alias("ip_failures"),
            F.sum("successes").alias("ip_successes"),
            F.sum("switched_failures").alias("ip_switches"),
            F.count("*").alias("ip_accounts"),
            count_if(col("successes") == 0).alias("ip_repelled"),
        )
    )
