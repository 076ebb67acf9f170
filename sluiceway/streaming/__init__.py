"""Structured Streaming jobs that update results incrementally as records arrive.

Each job stores its output and checkpoint under one root directory and resumes from the checkpoint
on restart. ``start`` returns the running query: with ``poll_seconds`` it polls for new input
at that interval, and without it processes all available input and then stops.
"""
