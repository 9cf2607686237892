"""Structured Streaming jobs that incrementally update a store as events and orders arrive.

Each job takes streaming DataFrames and a store, and returns a stream writer. The caller sets the
trigger and starts it; restarting the same job on the same store resumes from its checkpoint.

No job uses an event-time watermark. Some events are timestamped after their delivery, and a single
one would advance the watermark and silently drop valid rows. Where lateness matters, it is measured
per row against that row's `delivered_on`, so results do not depend on micro-batch boundaries.
"""
