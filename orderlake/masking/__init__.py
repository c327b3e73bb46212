"""Pseudonymized extracts that preserve referential integrity, plus matching synthetic orders.

This is not anonymization: tokens are order-preserving and can be reversed with the dictionary.
"""
