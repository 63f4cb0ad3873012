"""Reusable ``DataFrame -> DataFrame`` transformations.

They are designed for skewed data, where one device, location or duplicated record may account for a large
share of all rows.
"""
