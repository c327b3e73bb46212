"""Orderlake: Spark pipelines that turn raw ERP sales-order extracts into a forecast-ready demand report."""

__version__ = "0.1.0"
