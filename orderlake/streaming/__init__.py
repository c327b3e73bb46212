"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because ERP corrections can arrive arbitrarily late and must still apply.
"""
