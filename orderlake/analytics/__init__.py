"""Demand planning analytics: time series, demand value, order books and material supersession.

Parameters named `lines` expect deduplicated demand lines; see `orderlake.plans.lines`.
"""
