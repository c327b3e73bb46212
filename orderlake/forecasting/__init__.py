"""Demand series forecasts and predictions for individual order items.

Every model is trained across all series or items at once, using aggregations and joins or MLlib.
"""
