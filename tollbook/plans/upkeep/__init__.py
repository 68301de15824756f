"""Idempotent jobs that build and maintain stored tables. Reruns and restarts do not duplicate rows."""
