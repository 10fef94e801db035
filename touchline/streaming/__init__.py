"""Structured Streaming jobs: the first-touch report, daily appointment counts and a
run monitor, each kept exactly once through checkpoints and batch-id commits."""
