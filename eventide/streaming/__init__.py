"""Streaming jobs: Structured Streaming queries with checkpoints and state.

Bounded replays (the tests, backfills) run with ``availableNow`` and return
what the sink holds; production runs the same queries with a processing-time
trigger.
"""
