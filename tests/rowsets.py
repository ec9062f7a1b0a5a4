"""Comparing DataFrame contents in tests."""


def rows(df, *cols):
    """Sorted tuples of the given columns (all columns when none are given)."""
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
