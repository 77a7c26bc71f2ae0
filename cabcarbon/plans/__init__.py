"""Batch jobs that compose sources and operators: load, clean, transform and analyse."""
