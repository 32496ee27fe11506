"""Reusable DataFrame-to-DataFrame operators.

Each operator is a plain function that chains with ``DataFrame.transform``.
They are written with built-in DataFrame operations only, so Catalyst sees
the whole plan, pushes filters into scans and picks the join strategy.
"""
