"""Structured Streaming jobs: continuously upserted payslip and price tables."""
