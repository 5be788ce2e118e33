"""Runnable jobs: read a folder of delivery tables, run an analysis or a
multi-step job, return the result DataFrame."""
