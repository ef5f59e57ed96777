"""Skew-resistant grouped and ordered operations that avoid processing a whole group in one task.

A single venue, name or duplicated row may account for a large part of a table. The standard
operations (a window over the group, an exact percentile, a collected list) are therefore used only
when group size is bounded by the number of dates, or after a count has ruled out hot keys.
"""
