"""Comparing Spark results as multisets of rows."""


def rows_of(df, columns=None):
    """Rows of a Spark DataFrame as a sorted list of tuples (for multiset comparison)."""
    columns = columns or df.columns
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def dict_rows(dicts, columns):
    return sorted((tuple(d[c] for c in columns) for d in dicts), key=repr)
