"""Structured Streaming jobs over the live feeds.

Each job checkpoints under its output path and can be stopped and restarted at any time. No job
sets a watermark: updates may arrive days late and must never be dropped.
"""
