"""Tasks hold a bounded number of rows, however well these compress."""

from roomrank import session
from roomrank.plans import ranking, recommender


def test_rows_are_dealt_by_their_number(spark):
    table = spark.range(5000)
    assert session.split_by(table, "id", rows=5000, per_task=5000) is table
    dealt = session.split_by(table, "id", rows=5000, per_task=50)
    assert dealt.rdd.getNumPartitions() == 100 and dealt.distinct().count() == 5000


def test_best_scores_are_found_in_bounded_tasks(spark, small, monkeypatch):
    whole = recommender.top_k_scores(spark, small)
    expected = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    tasks = -(-recommender.impressions(spark, small).count() // 50)
    found = recommender.top_k_scores(spark, small)
    assert sorted(map(tuple, found.collect())) == expected
    assert found.rdd.getNumPartitions() >= tasks


def test_hotel_history_is_counted_in_bounded_tasks(spark, small, monkeypatch):
    expected = sorted(map(tuple, ranking.hotel_history_features(spark, small).collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    found = ranking.hotel_history_features(spark, small)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(found.inputFiles()) > 10


class PlanStore(session.TableStore):
    """A store that also keeps the plan of the last table."""

    def save(self, df, name):
        self.plan = df._jdf.queryExecution().executedPlan().toString()
        return super().save(df, name)


def test_hotel_history_moves_each_showing_twice(spark, small, monkeypatch, tmp_path):
    """By search and hotel, then by hotel and day; all else that moves is a row for a hotel and day."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    store = PlanStore(spark, str(tmp_path))
    ranking.hotel_history_features(spark, small, store)
    assert store.plan.count("REPARTITION_BY_NUM") == 3  # the first is planned twice and reused


def test_hotel_history_of_odd_rows(spark, tmp_path):
    """Rows made up for the test: repeats, equal seconds, and missing searches, hotels, dates and outcomes."""
    rows = [
        (1, 7, "2013-01-01 10:00:00", 1, 1), (1, 7, "2013-01-02 10:00:00", 0, 0), (2, 7, "2013-01-01 10:00:00", None, None),
        (3, 7, "2013-01-01 10:00:01", 1, 0), (None, 7, "2013-01-03 00:00:00", 0, 1), (None, 7, "2013-01-03 00:00:00", 0, 1),
        (4, 7, None, 1, 1), (5, 7, None, 1, 1), (6, 7, "2013-01-04 00:00:00", 0, 0), (6, None, "2013-01-01 10:00:00", 1, 1), (6, 8, "", 1, 1), (7, 8, "2013", 0, 0),
    ]
    spark.createDataFrame(rows, "srch_id bigint, prop_id int, date_time string, click_bool int, booking_bool int").write.parquet(str(tmp_path / "impressions.parquet"))
    found = {(row[0], row[1]): tuple(row[3:6]) for row in ranking.hotel_history_features(spark, str(tmp_path)).collect()}
    assert found == {
        (1, 7): (0, 0, 0), (2, 7): (0, 0, 0), (3, 7): (2, 1, 1), (None, 7): (3, 2, 1), (6, 7): (4, 2, 2),
        (4, 7): (0, 0, 0), (5, 7): (0, 0, 0), (6, 8): (0, 0, 0), (7, 8): (1, 1, 1),
    }
