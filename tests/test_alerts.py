"""Late feeds are reported when the listing's time passes the deadline, once, across restarts."""

from __future__ import annotations

from datetime import datetime

from lakeloader.streaming.alerts import alert_late_feeds, read_alerts

LISTING = "path string, modified timestamp_ntz"


def test_each_late_feed_is_reported_once(spark, tmp_path):
    expected, landing, alerts, checkpoint = (str(tmp_path / name) for name in ("expected", "landing", "alerts", "checkpoint"))
    feeds = [("whole", "/a"), ("part", "/a"), ("part", "/b"), ("part", "/c"), ("never", "/x"), ("never", "/x"), ("late", "/d"), ("nothing", None)]
    spark.createDataFrame(feeds, "feed string, path string").coalesce(1).write.parquet(expected)

    def arrive(*files):
        spark.createDataFrame([(path, datetime(2024, 3, day, hour)) for path, day, hour in files], LISTING).coalesce(1).write.mode("append").parquet(landing)
        listing = spark.readStream.schema(LISTING).option("maxFilesPerTrigger", 1).parquet(landing)
        alert_late_feeds(spark, listing, expected, "2024-03-20 06:00:00", alerts, checkpoint)
        return sorted(map(tuple, read_alerts(spark, alerts).collect()))

    assert arrive(("/a", 18, 1), ("/a", 18, 1), ("/A", 18, 2), ("/other", 18, 3)) == []
    assert arrive(("/c", 20, 6), ("/other", 20, 6)) == []
    want = [("late", 1, ["/d"]), ("never", 1, ["/x"]), ("part", 1, ["/b"])]
    assert arrive(("/d", 20, 7), ("/other", 21, 1)) == want
    assert arrive(("/b", 22, 1), ("/x", 23, 1)) == want
