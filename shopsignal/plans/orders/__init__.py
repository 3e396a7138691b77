"""Order payment deadline queries: streaming outcomes, daily settlement and monitoring."""
