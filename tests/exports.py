"""Small made-up exports of the shop, written as one Parquet file per table."""

import datetime as dt

from tidemark.sources.tables import SCHEMAS

DAY = dt.date.fromisoformat
LOADED = dt.datetime(2023, 1, 1)


def transaction(order_id, day, email="a@example.com", items=("p1",), kind="purchase", loaded=LOADED):
    return (order_id, email, kind, list(items), len(items), 10.0 * len(items), f"{day} 08:00:00", DAY(day), loaded)


def seconds(day, offset=0):
    return int(dt.datetime.combine(DAY(day), dt.time(), dt.timezone.utc).timestamp()) + offset


def hit(hit_id, day, visitor=7, page="home", at=60, start=0, campaign=None):
    return (hit_id, 1, visitor, 8, 1, seconds(day, at), seconds(day, at), seconds(day), seconds(day, start), page,
            "https://shop.example/", campaign, "USD", "linux", "10.0.0.1", DAY(day))


def later_hit(hit_id, day, visitor=7, page="home", at="60"):
    text = str(seconds(day, int(at))) if at else ""
    return (hit_id, 1, visitor, 8, 1, text, seconds(day), seconds(day), seconds(day), page, "https://shop.example/",
            None, "linux", "10.0.0.1", "firefox", DAY(day))


def write_exports(spark, folder, **rows):
    """Write every source table to ``folder``, empty unless its rows are given."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
