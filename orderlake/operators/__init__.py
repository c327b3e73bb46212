"""Generic DataFrame operators, independent of the ERP schemas.

All are designed for skewed data, where a single key can account for a large share of the rows.
"""
