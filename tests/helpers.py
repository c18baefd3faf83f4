"""Small helpers for comparing Spark results."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.isoformat()
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def as_bag(items):
    return Counter(tuple(norm(x) for x in r) for r in items)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
