"""Serving layer for the published report: pagination, key history, JSON export and ad hoc SQL."""
