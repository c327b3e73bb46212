"""Data sources and sinks: ERP extracts, CSV files and the table store."""
