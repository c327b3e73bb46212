"""Data quality: checks that warn without dropping rows, a results log and diagnostic audits."""
