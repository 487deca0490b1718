"""Structured Streaming jobs.

Each job reads its log with `readStream` and an explicit schema, keeps its
progress and state in a checkpoint, and writes every micro-batch into its own
`batch=<id>` folder. A micro-batch replayed after a failure overwrites its own
folder, so restarts neither lose nor duplicate output.
"""
