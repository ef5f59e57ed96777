"""Interval operations on shifts: overlap detection and staffing over time."""
