"""Dashboards and the project schedule, each a set of lazy DataFrames."""
