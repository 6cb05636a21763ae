"""Column names and business parameters of the seller churn model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.months import cohort_range, to_month_number

SELLER = "seller_id"
COHORT = "cohort"
KEY = [SELLER, COHORT]
EVENT_MONTH = "cohort_info"
RUN_DATE = "run_date"
TARGET = "target_churn"
STATE = "sel_seller_state"
IS_DELIVERED = "order_status = 'delivered'"

# Placeholders for nulls and infrequent levels in categorical features.
MISSING_LEVEL = "Missing"
RARE_LEVEL = "Rare"

# Sentinel for null numeric features, used where a model or feature screening requires a number.
MISSING_NUMBER = -99999999.0

# Features used by the production model.
NUMERIC_FEATURES = (
    "ord_mean_estimated_days_to_order_delivery_m6",
    "ord_std_estimated_days_to_order_delivery_m9",
    "ord_std_days_to_order_posting_m9",
    "ord_max_diff_days_actual_estimated_delivery_m9",
    "ord_recency_m9",
    "itm_mean_product_name_lenght_products_m3",
    "itm_std_product_description_lenght_products_m3",
    "itm_min_product_description_lenght_products_m3",
    "itm_sum_price_products_m6",
    "itm_std_price_products_m6",
    "itm_min_freight_value_products_m6",
    "itm_std_days_to_post_products_m9",
    "rev_std_delay_answer_review_m9",
    "rev_std_days_to_sent_survey_m9",
    "pay_std_value_not_credit_card_m9",
    "geo_max_distance_customer_seller_m3",
)
MODEL_FEATURES = (*NUMERIC_FEATURES, STATE)

# Score thresholds between the production ratings, from G to A.
RATING_LIMITS = (
    207.4315643310547,
    257.7500915527344,
    311.5066223144531,
    381.15089416503906,
    595.8975219726562,
    894.8505554199219,
)

# Labels used in monitoring tables for the training, test and production periods, in that order.
PERIOD_NAMES = ("Treino", "Teste", "Produção")


@dataclass(frozen=True)
class Periods:
    """Cohort boundaries for model development.

    The training set covers ``start`` through ``split``, and the out-of-time test set covers the
    following months through ``end``. Monitoring assigns ``split`` to the test period instead.
    """

    start: int = 201710
    split: int = 201802
    end: int = 201803

    def __post_init__(self) -> None:
        if (
            not to_month_number(self.start)
            <= to_month_number(self.split)
            < to_month_number(self.end)
        ):
            raise ValueError(
                f"cohort bounds must be ordered start <= split < end, got {self}"
            )

    @property
    def cohorts(self) -> list[int]:
        return cohort_range(self.start, self.end)

    @property
    def train_cohorts(self) -> list[int]:
        return cohort_range(self.start, self.split)

    def in_training(self) -> Column:
        return F.col(COHORT).between(self.start, self.split)

    def out_of_time(self) -> Column:
        return (F.col(COHORT) > self.split) & (F.col(COHORT) <= self.end)

    def in_test_period(self) -> Column:
        return F.col(COHORT).between(self.split, self.end)

    def with_split_name(self, df: DataFrame) -> DataFrame:
        """Filter to the development cohorts and add a ``split_name`` column ('train' or 'oot')."""
        split_name = F.when(F.col(COHORT) <= self.split, "train").otherwise("oot")
        development_df = df.filter(F.col(COHORT).between(self.start, self.end))
        return development_df.withColumn("split_name", split_name)

    def period_name(self) -> Column:
        """Map each cohort to its monitoring period in ``PERIOD_NAMES``."""
        training, test, production = PERIOD_NAMES
        training_case = F.when(F.col(COHORT) < self.split, training)
        return training_case.when(F.col(COHORT) <= self.end, test).otherwise(production)


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    ``features``, ``tree_settings`` and ``rating_limits`` are computed during training unless
    set here. ``audience_filters`` maps flag columns to the values that make a seller eligible;
    by default a seller needs a delivered order within ``history_months``. ``score_group`` names a
    grouping column; scores and ratings are fitted, or rating limits supplied, per group.
    ``search_ranges`` overrides the model family's ``SearchSpace``, and ``rating_rules`` overrides
    ``RatingRules``. ``adaptive_search`` searches the full ranges, choosing trials based on earlier
    results. ``fit_partitions`` is the task count per fit, derived from the row count by default.
    """

    periods: Periods = field(default_factory=Periods)
    scoring_start: int = 201801
    scoring_end: int = 201810
    history_months: int = 9
    horizon_months: int = 6
    windows: Sequence[int] = (3, 6, 9)
    audience_filters: Mapping[str, Sequence[Any]] | None = None
    source_selections: Mapping[str, str] = field(default_factory=dict)
    require_products: bool = False
    drop_columns: Sequence[str] = ()
    folds: int = 5
    trials: int = 100
    ratings: int = 7
    seed: int = 42
    explained_rows: int = 10_000
    features: Sequence[str] | None = None
    tree_settings: Mapping[str, Any] | None = None
    rating_limits: Sequence[float] | Mapping[str, Sequence[float]] | None = None
    score_group: str | None = None
    family: str = "boosted_trees"
    search_ranges: Mapping[str, Sequence[float] | int] = field(default_factory=dict)
    adaptive_search: bool = False
    rating_rules: Mapping[str, Any] = field(default_factory=dict)
    fit_partitions: int | None = None

    @property
    def model_inputs(self) -> list[str] | None:
        """The configured features and score group column, or None if features must be selected."""
        if self.features is None:
            return None
        return list(dict.fromkeys(filter(None, [*self.features, self.score_group])))

    @property
    def scoring_cohorts(self) -> list[int]:
        return cohort_range(self.scoring_start, self.scoring_end)

    @property
    def all_cohorts(self) -> list[int]:
        """The sorted union of the development and scoring cohorts."""
        return sorted({*self.periods.cohorts, *self.scoring_cohorts})

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Build settings from parsed JSON, using defaults for missing keys."""
        return cls(**{**config, "periods": Periods(**config.get("periods", {}))})


DEFAULTS = Settings()
PERIODS = DEFAULTS.periods
