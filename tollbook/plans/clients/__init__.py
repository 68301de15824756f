"""Proxy usage by client: rankings, churn, sessions, peak rates and user attribution."""
