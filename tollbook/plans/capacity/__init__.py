"""Capacity planning for proxies and links: load percentiles, rolling rates, bursts, seats and anomalies."""
