"""Batch jobs that compose operators and maintain their output tables."""
