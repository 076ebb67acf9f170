"""Spark jobs that clean, publish and profile tabular data, and audit the workflows around it."""

__version__ = "0.1.0"
