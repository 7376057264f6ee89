"""Structured Streaming jobs that incrementally update published tables.

Each function returns a :class:`~ambit.streaming.runner.StreamJob` that has not been started.
"""
