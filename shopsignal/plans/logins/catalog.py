"""Registry of the login queries."""

from shopsignal.plans.logins import attacks, follow_ups, history, live, takeover

QUERIES = (
    live.login_fail_burst_job,
    live.login_fail_pair_job,
    live.success_after_failures_stream,
    live.new_address_sign_ins_stream,
    history.login_fail_bursts_backfill,
    history.login_fail_pairs_backfill,
    history.login_fail_runs,
    history.login_detector_comparison,
    history.login_recent_failure_counts,
    attacks.password_spray_ips,
    attacks.requests_from_alerted_ips,
    attacks.login_attack_rings,
    follow_ups.login_alert_cooldown_stream,
    follow_ups.top_alerted_users_stream,
    follow_ups.purchases_after_login_alert_stream,
    takeover.account_takeover_model,
)
