"""Structured Streaming jobs that keep tables up to date as files land.

Rows can arrive days late or be redelivered, and each must be counted exactly once. No stream therefore
uses a watermark, and every sink is an idempotent upsert, so replaying a batch has no effect.
"""
