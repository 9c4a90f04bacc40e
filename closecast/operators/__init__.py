"""DataFrame-to-DataFrame transformations.

Raw input is skewed: one symbol, service or request may account for a large share of all rows. Every operator
therefore starts with an aggregation that combines map-side. After that, a symbol has at most one row per calendar
day, which bounds the size of the per-symbol windows and arrays. Unbounded groups, such as a service's readings or
all symbols in a ranking, are split into buckets first.
"""
