"""Abandoned carts followed through a stream that stops, resumes and brings late and resent hits."""

import random

from exports import hit, rows_of
from tidemark.sources.tables import HIT_FEED
from tidemark.streaming.carts import abandoned_carts, watch_carts
from tidemark.streaming.sources import table_stream

DAY = 86_400


def expected(hits):
    """Abandoned carts found by comparing every cart hit with all hits of its visitor."""
    seen = [(h[2], h[5], (h[9] or "").strip(" ").lower()) for h in hits]
    end, found = max(t for _, t, _ in seen), set()
    for visitor, t, page in seen:
        mine = [(u, p) for v, u, p in seen if v == visitor and visitor is not None]
        if page not in ("cart", "checkout") or not mine or t + DAY >= end:
            continue
        ordered = any(p == "order confirmation" and t <= u <= t + DAY for u, p in mine)
        returned = any(p in ("cart", "checkout") and t < u <= t + DAY for u, p in mine)
        if not ordered and not returned:
            found.add((visitor, 8, t, "checkout" if (t, "checkout") in mine else "cart"))
    return sorted(found, key=repr)


def test_carts_after_every_restart_equal_brute_force(spark, scratch):
    rng = random.Random(11)
    pages = ["cart", " Cart", "CHECKOUT", "order confirmation", "home", None]
    # Times on a coarse grid, so that hits often lie exactly a day apart.
    hits = [
        hit(i, "2023-01-01", rng.choice([1, 2, 3, 4, None]), rng.choice(pages), at=rng.randrange(60) * DAY // 4)
        for i in range(120)
    ]
    folder, landed = f"{scratch}/hits", []
    for part in (hits[:50], hits[50:90], hits[90:] + hits[:20]):
        spark.createDataFrame(part, HIT_FEED).coalesce(1).write.mode("append").parquet(folder)
        landed += part
        stream = table_stream(spark, folder, "hit_feed", files_per_batch=1, pattern="*.parquet")
        watch_carts(stream, f"{scratch}/sink", f"{scratch}/checkpoint")
        assert rows_of(abandoned_carts(spark, f"{scratch}/sink")) == expected(landed)
    assert expected(hits)


def test_no_hits_yet(spark, scratch):
    assert abandoned_carts(spark, f"{scratch}/sink").collect() == []
