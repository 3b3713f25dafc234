"""Batch and streaming Spark jobs for motor-insurance policies, claims and vehicle telemetry."""
