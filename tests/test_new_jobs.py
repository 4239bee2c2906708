"""Price history, room types and monthly ratings over small made-up tables."""

import datetime as dt

from tessera.plans import reviews


def _line(listing, price, name="Flat"):
    return f"{listing},{name},7,Ann,North,Old Town,1.0,2.0,Private room,{price},1,0,,,1,365"


def test_rating_months_follow_utc(spark, tmp_path):
    spark.sql("SELECT 1L AS hotel_id, 2L AS review_id, '' AS review, r AS rating, timestamp(t) AS posted_at FROM VALUES "
              "('4', '2026-01-31 23:30:00Z'), ('2', '2026-01-01 00:00:00Z'), ('five', '2026-02-01 00:00:00Z'), ('5', null) "
              "AS v(r, t)").write.parquet(f"{tmp_path}/hotel_reviews.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = reviews.hotel_rating_by_month(spark, str(tmp_path)).orderBy("month").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.month, r.n, r.mean) for r in rows] == [(dt.date(2026, 1, 1), 2, 3.0), (dt.date(2026, 2, 1), 0, None)]
