"""Analytics on stored facts, hourly readings and stations, implemented as DataFrame transformations.

The fact key allows one row per series and day, so a window over a series is bounded by the number of days.
"""
