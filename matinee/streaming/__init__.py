"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs use no watermarks, so late ratings are never dropped. Every table write is tagged with its
micro-batch id, so a batch replayed after a restart is not counted twice.
"""
