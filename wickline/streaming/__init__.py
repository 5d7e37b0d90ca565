"""Streaming jobs. Each checkpoints to its own directory, so it can be stopped and restarted at any time."""
