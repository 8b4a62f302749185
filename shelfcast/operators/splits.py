"""Three ways to hold out the future: each SKU's last rows, one cutoff date, and walk-forward folds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.sql_text import (
    aggregate_into_rows,
    with_columns,
    named_columns,
    struct,
)
from shelfcast.functions.weeks import add_weeks, date_literal, weeks_between
from shelfcast.operators.features import (
    LOOKBACK_ROWS,
    NEXT_WEEK,
    ROW_NO,
    CUMULATIVE_WINDOW,
    FULL_SERIES_WINDOW,
    with_features,
)
from shelfcast.operators.ordering import rank_top_n
from shelfcast.schemas import DATASET_COLUMNS, TARGET
from shelfcast.session import materialize_as_parquet

TRAIN, TEST = "train", "test"
FOLD_WEEKS = 6

# Whether a row has all inputs and a target. The row number stands in for the history features, so
# that a query which uses none of them computes none.
_IS_TRAINABLE = f"""(row_no > {LOOKBACK_ROWS} AND {TARGET} IS NOT NULL
    AND avg_net_price IS NOT NULL AND avg_discount_pct IS NOT NULL)"""


@dataclass(frozen=True)
class SplitRules:
    """A SKU needs ``min_weeks`` trainable rows to learn from and ``test_weeks`` more to be tested on."""

    min_weeks: int = 8
    test_weeks: int = 6

    def __post_init__(self) -> None:
        if self.min_weeks < 0 or self.test_weeks < 1:
            raise ValueError("min_weeks must be at least 0 and test_weeks at least 1")

    @property
    def min_trainable(self) -> int:
        return self.min_weeks + self.test_weeks


DEFAULT_SPLIT_CONFIG = SplitRules()
LONG_HISTORY_SPLIT_CONFIG = SplitRules(min_weeks=20)


def get_trainable_rows(weekly: DataFrame, **others: str) -> DataFrame:
    """The rows with all inputs and a target. Dropped rows have still fed their neighbours' features."""
    return (
        with_features(weekly, row_no=ROW_NO, **others)
        .filter(_IS_TRAINABLE)
        .drop("row_no")
    )


def assign_splits(
    weekly: DataFrame, rules: SplitRules = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """Every weekly row with its features, its SKU's counts and its ``split``, null if it is in neither."""
    counted = with_columns(
        with_features(
            weekly, row_no=ROW_NO, weekly_rows=f"count(*) {FULL_SERIES_WINDOW}"
        ),
        trainable_rows=f"sum(int({_IS_TRAINABLE})) {FULL_SERIES_WINDOW}",
        trainable_no=f"sum(int({_IS_TRAINABLE})) {CUMULATIVE_WINDOW}",
    )
    split = f"""CASE
        WHEN NOT {_IS_TRAINABLE} OR trainable_rows < {rules.min_trainable} THEN NULL
        WHEN trainable_rows - trainable_no < {rules.test_weeks} THEN '{TEST}'
        ELSE '{TRAIN}' END"""
    return with_columns(counted, split=split)


def get_train_test_rows(labelled: DataFrame) -> DataFrame:
    """The train and test rows among labelled ones, without the counters."""
    return labelled.filter("split IS NOT NULL").drop(
        "row_no", "weekly_rows", "trainable_rows", "trainable_no"
    )


def split_per_sku(
    weekly: DataFrame, rules: SplitRules = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """Trainable rows of the eligible SKUs; ``split`` holds out each SKU's last ``test_weeks`` of them."""
    return get_train_test_rows(assign_splits(weekly, rules))


def filter_split(dataset: DataFrame, split: str) -> DataFrame:
    return dataset.filter(f"split = '{split}'").drop("split")


def preview_splits(
    weekly: DataFrame, count: int = 5, rules: SplitRules = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """The first rows of each split by SKU and week.

    A count finds the first SKU that is sure to fill both lists, and features are built only up to that one.
    """
    if count <= rules.test_weeks:
        priced = (
            weekly.dropna(subset=["avg_net_price", "avg_discount_pct"])
            .groupBy("sku_id")
            .count()
        )
        enough = LOOKBACK_ROWS + 1 + max(rules.min_weeks, count) + rules.test_weeks
        if (
            last_sku := priced.filter(f"count >= {enough}")
            .selectExpr("min(sku_id)")
            .first()[0]
        ) is not None:
            weekly = weekly.filter(weekly.sku_id <= last_sku)
    dataset = split_per_sku(weekly, rules)
    train, test = (
        rank_top_n(
            dataset.filter(f"split = '{split}'"),
            ["sku_id", "week_start"],
            count,
            "row_no",
        )
        for split in (TRAIN, TEST)
    )
    return train.union(test).select("split", "row_no", *DATASET_COLUMNS)


def split_at_cutoff(
    weekly: DataFrame, test_weeks: int = DEFAULT_SPLIT_CONFIG.test_weeks
) -> tuple[DataFrame, date | None]:
    """All trainable rows, stored, and the week ``test_weeks`` before the newest; ``split`` holds out the rest."""
    rows = materialize_as_parquet(get_trainable_rows(weekly))
    cutoff = rows.selectExpr(add_weeks("max(week_start)", -test_weeks)).first()[0]
    return (
        with_columns(
            rows, split=f"IF(week_start > {date_literal(cutoff)}, '{TEST}', '{TRAIN}')"
        ),
        cutoff,
    )


def split_into_folds(weekly: DataFrame, fold_weeks: int = FOLD_WEEKS) -> DataFrame:
    """All trainable rows with their ``target_week`` and ``fold``, counted from 1 back from the newest week.

    Folds go by the week in which the target became known, so older folds never see a newer target.
    """
    newest = weekly.selectExpr("max(week_start)").scalar()
    rows = get_trainable_rows(weekly, target_week=NEXT_WEEK).withColumn(
        "newest", newest
    )
    return with_columns(
        rows, fold=f"int({weeks_between('target_week', 'newest')} DIV {fold_weeks}) + 1"
    ).drop("newest")


def compute_sku_eligibility(
    weekly: DataFrame, rules: SplitRules = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """Per SKU: whether it enters the dataset, which rule keeps it out, and where its split falls."""
    findings = named_columns(
        status=f"""CASE
            WHEN weekly_rows < {rules.min_weeks} THEN 'short_history'
            WHEN trainable_rows < {rules.min_trainable} THEN 'too_few_trainable'
            ELSE 'eligible' END""",
        last_train_week=f"max(week_start) FILTER (WHERE split = '{TRAIN}')",
        first_test_week=f"min(week_start) FILTER (WHERE split = '{TEST}')",
    )
    return (
        assign_splits(weekly, rules)
        .groupBy("sku_id", "weekly_rows", "trainable_rows")
        .agg(*findings)
    )


def build_funnel_stage_exprs(rules: SplitRules) -> list[str]:
    """Per stage of the build, a struct of aggregates over labelled rows: the rows, SKUs and weeks left.

    A SKU is counted at its first row. Free of distinct counts, these can be observed during a write.
    """
    has_history = f"weekly_rows >= {rules.min_weeks}"
    is_eligible = f"trainable_rows >= {rules.min_trainable}"
    rows_and_skus = {
        "loaded": ("true", "true"),
        "enough_history": (has_history, has_history),
        "trainable": (
            f"{has_history} AND {_IS_TRAINABLE}",
            f"{has_history} AND trainable_rows > 0",
        ),
        "eligible": ("split IS NOT NULL", is_eligible),
        TRAIN: (
            f"split = '{TRAIN}'",
            f"{is_eligible} AND trainable_rows > {rules.test_weeks}",
        ),
        TEST: (f"split = '{TEST}'", is_eligible),
    }
    return [
        struct(
            stage_no=number,
            stage=f"'{stage}'",
            n_rows=f"count_if({has_row})",
            n_skus=f"count_if(row_no = 1 AND {has_sku})",
            first_week=f"min(IF({has_row}, week_start, NULL))",
            last_week=f"max(IF({has_row}, week_start, NULL))",
        )
        for number, (stage, (has_row, has_sku)) in enumerate(
            rows_and_skus.items(), start=1
        )
    ]


def compute_stage_funnel(
    weekly: DataFrame, rules: SplitRules = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """One row per stage of the dataset build."""
    return aggregate_into_rows(
        assign_splits(weekly, rules), build_funnel_stage_exprs(rules)
    )
