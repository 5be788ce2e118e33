"""The analyses, as pure functions from DataFrames to a DataFrame.

Functions named for an analysis take the tables they read and return the
result; none collects, starts a session or writes unless its name says so.
Where a docstring says "attempts are current", pass the output of
``attempts.current_attempts`` (the plans in ``depotflow.plans`` do).
"""
