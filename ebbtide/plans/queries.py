"""Entry points that run each pipeline job on a directory of source tables.

Each entry point writes to the store at ``root`` (by default a new store in the shared directory),
returns the job's main output table as persisted, and cleans up its temporary tables. Jobs that
build features read from the store's intermediate layer when ``data_dir`` is None.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.features.catalog import FEATURE_COHORTS, feature_names
from ebbtide.functions.months import cohort_range
from ebbtide.modeling.classifier import (
    MODEL_FAMILIES,
    ModelSpec,
    Trainer,
    load_classifier,
)
from ebbtide.modeling.folds import repartition_deterministically
from ebbtide.modeling.logistic import LOGISTIC_REGRESSION
from ebbtide.modeling.queries import default_model_spec
from ebbtide.modeling.trees import RANDOM_FOREST, TreeSettings
from ebbtide.operators.checks import require_rows, count_rows_per_key
from ebbtide.operators.reshape import create_small_dataframe, union_with_label
from ebbtide.plans import champion, deliveries, experiment, sources
from ebbtide.preparation.marketplace import sales
from ebbtide.session import map_concurrently
from ebbtide.settings import (
    COHORT,
    DEFAULTS,
    KEY,
    MISSING_LEVEL,
    MODEL_FEATURES,
    PERIODS,
    RUN_DATE,
    STATE,
    TARGET,
    Settings,
)
from ebbtide.sources.files import generate_version_id
from ebbtide.sources.history import get_first_scores, get_labelled_scores
from ebbtide.sources.scratch import materialize, with_temp_table_cleanup
from ebbtide.sources.store import MODELING, SCORING, SOURCES, Layer, TableStore
from ebbtide.sources.tables import Tables, load_tables

# Production features with default tree hyperparameters: no feature selection or tuning.
FIXED_MODEL_SETTINGS = Settings(features=MODEL_FEATURES, tree_settings={})

OUTPUT_COLUMNS = ["proba", "score", "rating"]
DEPLOYED_OUTPUT_COLUMNS = [
    *("new_proba", "oof_proba", "new_score"),
    *("n_ratings", "new_rating", "lo", "hi", "rescaled_score"),
]


@with_temp_table_cleanup
def preprocess_marketplace(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    require_products: bool = False,
) -> DataFrame:
    """Write the seven seller-keyed tables and return their monthly row, seller and order counts."""
    store = TableStore.open(spark, root, SOURCES)
    raw_tables = load_tables(spark, data_dir)
    return sources.profile_intermediate_layer(
        sources.preprocess(store, raw_tables, require_products)
    )


def _read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled feature rows that previous runs stored for the development cohorts."""
    labelled_df = PERIODS.with_split_name(
        get_labelled_scores(load_tables(spark, data_dir))
    )
    return materialize(labelled_df.select(*KEY, TARGET, *MODEL_FEATURES), "stored-rows")


@with_temp_table_cleanup
def report_model_experiment(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    features: Sequence[str] = MODEL_FEATURES,
    run_name: str = "candidate",
    root: str | None = None,
) -> DataFrame:
    """Write a candidate's evaluation to ``experiments/<run_name>`` and return its predictions."""
    store = TableStore.open(spark, root, f"experiments/{run_name}")
    spec = ModelSpec(features, trees)
    labelled_df = _read_stored_features(spark, data_dir)
    predictions_df = experiment.report_experiment(store, labelled_df, spec, DEFAULTS)
    store.write_json(Layer.MODEL_INPUT, "recipe", asdict(spec))
    renamed_cols = (F.col(name).alias(f"new_{name}") for name in ("proba", "score"))
    evaluation_cols = ("band", "tpr", "fpr", "precision_1")
    return predictions_df.select(
        "split_name", *KEY, TARGET, *renamed_cols, *evaluation_cols
    )


def _materialize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_first_scores(load_tables(spark, data_dir)), "scores")


def _materialize_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_labelled_scores(load_tables(spark, data_dir)), "labelled")


def _select_training_rows(run_tables: Tables) -> DataFrame:
    return (
        get_labelled_scores(run_tables)
        .filter(PERIODS.in_training())
        .select(*KEY, TARGET, *MODEL_FEATURES)
    )


def _fit_and_save(store: TableStore, train_df: DataFrame, spec: ModelSpec) -> str:
    path = store.path(Layer.MODELS, f"explained_{spec.family}/{generate_version_id()}")
    Trainer(train_df).fit(spec).save(store.spark, path)
    return path
