"""Tests that streaming output matches batch despite out-of-order data, restarts and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ebbtide.cohorts.calendar import aggregate_monthly_activity
from ebbtide.preparation.marketplace import sales
from ebbtide.sources.history import first_runs, get_first_scores
from ebbtide.sources.tables import load_tables
from ebbtide.streaming.activity import SellerActivityStream
from ebbtide.streaming.scores import RatingOutcomeStream, ScoreHistoryStream
from ebbtide.streaming.upsert import MonthlyTable, TriggerConfig
from tests.support import assert_same_rows

KEY_COLUMNS = ["seller_id", "cohort"]


def batch_history(tables):
    run_counts = (
        tables("score_runs").groupBy(*KEY_COLUMNS).agg(F.count("*").alias("n_runs"))
    )
    first_scores = get_first_scores(tables).select(
        *KEY_COLUMNS, "run_date", "proba", "score", "rating"
    )
    return first_scores.join(run_counts, KEY_COLUMNS)


def batch_outcomes(tables):
    scores_with_labels = get_first_scores(tables).join(
        first_runs(tables("label_runs")), KEY_COLUMNS, "left"
    )
    return scores_with_labels.groupBy("cohort", "rating").agg(
        F.count("*").alias("n_scored"),
        F.count("target_churn").alias("n_labelled"),
        F.expr("count_if(target_churn = 1) AS n_churned"),
        F.avg("target_churn").alias("churn_rate"),
    )


def batch_activity(tables):
    return aggregate_monthly_activity(sales(tables))


@pytest.mark.parametrize(
    ("job", "names", "batch_version"),
    [
        (ScoreHistoryStream, ["score_runs"], batch_history),
        (RatingOutcomeStream, ["score_runs", "label_runs"], batch_outcomes),
        (SellerActivityStream, ["shop_orders", "order_items"], batch_activity),
    ],
)
def test_stream_matches_batch_after_out_of_order_data_crash_and_replay(
    spark, odd_data, tmp_path, monkeypatch, job, names, batch_version
):
    rng = np.random.default_rng(2)
    tables = {name: pq.read_table(f"{odd_data}/{name}.parquet") for name in names}
    splits = {
        name: np.array_split(rng.permutation(len(t)), 2) for name, t in tables.items()
    }

    def write_input_files(split_index, file_name):
        for name, table in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(splits[name][split_index]), tmp_path / name / file_name
            )

    def run_stream():
        stream = job(spark, str(tmp_path / "stream"))
        stream.start(
            *(str(tmp_path / name) for name in names), TriggerConfig(1)
        ).awaitTermination()
        return stream.table()

    assert job(spark, str(tmp_path / "stream")).table().isEmpty()
    write_input_files(0, "first.parquet")
    assert not run_stream().isEmpty()

    original_replace_months = MonthlyTable.replace_months

    def fail_after_partial_write(table, df):
        original_replace_months(table, df.filter(F.col(table.month) == 201801))
        raise OSError("a crash that is made up for the test")

    write_input_files(1, "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a crash"
    ):
        patch.setattr(MonthlyTable, "replace_months", fail_after_partial_write)
        run_stream()

    write_input_files(0, "first-again.parquet")
    assert_same_rows(run_stream(), batch_version(load_tables(spark, odd_data)))
