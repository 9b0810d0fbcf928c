"""Screen a health plan's providers and claims against the exclusion list.

The list is always reduced to one row per join key, or to non-overlapping periods, before it is
joined to the roster or the claims. This prevents join fan-out for chains with thousands of listings.
"""
