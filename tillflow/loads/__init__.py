"""Idempotent batch jobs that merge incoming rows into stored tables."""
