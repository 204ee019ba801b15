import datetime
import decimal
import math


def norm_value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time():
        return v.date()
    return v


def norm(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)
