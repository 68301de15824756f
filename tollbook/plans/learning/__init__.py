"""Client behaviour models: clustering, bot detection and daily anomaly detection."""
