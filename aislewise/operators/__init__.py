"""DataFrame transformations that can be chained with `DataFrame.transform`.

The main aggregations take `by`, the grouping columns, and return those columns first. It defaults
to the category; `by=()` aggregates over the whole input.
"""
