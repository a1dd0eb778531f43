"""Warehouse analytics: views, additional reports and materialised counts."""
