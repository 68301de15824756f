"""Detections for security investigations: denial streaks, beaconing, shared accounts and malware contact."""
