"""Failed logins: streaming alerts, alert history and attack detection."""
