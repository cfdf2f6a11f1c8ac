"""Weekly figures of genres, on hand-worked observations."""

import datetime
import json

from reelhouse.operators.trends import genre_popularity_by_week


def test_latest_values_last_until_the_next_observation(spark):
    def body(*hits):
        return json.dumps({"results": [dict(zip(("id", "popularity", "genre_ids"), h, strict=True)) for h in hits]})

    def row(pos, day, text, attempt=1, error=None):
        return pos, attempt, datetime.datetime.fromisoformat(f"2024-{day}+00:00"), text, error

    rows = [
        row(0, "01-01T00:00:00", body((1, 1.00499999999, [18, 18, 35]), (2, 3.0, [18]), (3, None, [18]), (None, 9.0, [18]))),
        row(1, "01-07T23:59:59", body((2, 4.0, [18, 99]))),  # still the first week
        row(1, "01-07T23:59:59", body((2, 4.0, [18, 99]))),  # delivered twice
        row(2, "01-22T00:00:00", body((1, 5.0, [99, 100]), (1, 7.0, [18]))),  # the first of two hits counts
        row(3, "01-30T00:00:00", body((1, 8.0, None))),  # no genres from here on
        row(4, "01-08T00:00:00", body((1, 6.0, [18])) + "]"), row(5, "01-08T00:00:00", body((1, 6.0, [18])), error="timeout"),
    ]
    answers = spark.createDataFrame(rows, "pos long, attempt int, fetched_at timestamp, body string, error string")
    genres = spark.createDataFrame([(18, "Drama"), (35, "Comedy"), (99, "Drama"), (100, None)], "genre_id int, genre_name string")
    day = datetime.date
    expected = {
        (day(2024, 1, 1), "Drama", 2, 2.5), (day(2024, 1, 1), "Comedy", 1, 1.0),  # (1.005 * 2 + 4 * 2) / 4
        (day(2024, 1, 22), "Drama", 2, 4.33), (day(2024, 1, 29), "Drama", 1, 4.0),
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert {tuple(r) for r in genre_popularity_by_week(answers, genres).collect()} == expected
        assert genre_popularity_by_week(answers.limit(0), genres).collect() == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
