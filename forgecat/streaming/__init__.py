"""Structured Streaming jobs over the landed feeds.

The catalog itself is the state: every micro-batch reads the newest
catalog snapshot, merges its rows and commits snapshot ``batch_id + 1``.
A replayed batch finds its snapshot already committed and changes nothing,
so delivery is at-least-once into an idempotent merge. There is a single
writer per catalog folder.
"""
