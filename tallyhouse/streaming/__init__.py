"""Fault-tolerant tables that are updated incrementally as data arrives."""
