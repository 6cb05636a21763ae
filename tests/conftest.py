import os

import pytest

from ebbtide.modeling.folds import StratifiedFolds
from ebbtide.session import build_session
from ebbtide.settings import MODEL_FEATURES, PERIODS
from ebbtide.sources.history import get_labelled_scores
from ebbtide.sources.store import TableStore
from ebbtide.sources.tables import load_tables
from tests.odd_tables import write_edge_case_tables
from tests.support import load_labelled_rows


@pytest.fixture(scope="session")
def spark():
    """Yield a session that limits AQE coalescing, so ordered operators see multiple partitions."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ebbtide-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def training(data):
    """Return the training set as a pandas DataFrame with each row's expected stratified fold."""
    train_pdf = load_labelled_rows(data, "split_name = 'train'")
    by_label = train_pdf.groupby("target_churn")
    return train_pdf.assign(
        fold=5 * by_label.cumcount() // by_label.cohort.transform("size")
    )


@pytest.fixture(scope="session")
def folds(spark, data):
    train_df = get_labelled_scores(load_tables(spark, data)).where(
        PERIODS.in_training()
    )
    return StratifiedFolds(train_df, MODEL_FEATURES, 5)
