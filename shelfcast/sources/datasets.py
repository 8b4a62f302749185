"""Storage for the train and test datasets."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.weeks import utc_date
from shelfcast.operators.splits import TEST, TRAIN, filter_split
from shelfcast.schemas import DATASET_COLUMNS, DATASET_TYPES
from shelfcast.sources import filesystem
from shelfcast.sources.versions import VersionedFolder

# Date conversions for the ``week_start`` types that other tools write.
# pandas writes nanosecond timestamps, which Spark can only read as longs.
_WEEK_START_EXPR_BY_TYPE = {
    "timestamp": utc_date("week_start"),
    "bigint": utc_date("timestamp_micros(week_start DIV 1000)"),
}


class SplitRows(ABC):
    """Storage-independent interface for reading train and test datasets."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return both datasets as one DataFrame with a ``split`` column."""

    def train_and_test(self) -> tuple[DataFrame, DataFrame]:
        df = self.read()
        return filter_split(df, TRAIN), filter_split(df, TEST)


class Datasets(VersionedFolder, SplitRows):
    """Versioned Parquet store whose ``split=train`` and ``split=test`` partitions are replaced atomically."""

    def replace(self, df: DataFrame) -> None:
        """Replace both datasets in a single pass over ``df``, partitioning by its ``split`` column."""
        version, part = self.latest(), self.new_part()
        df = df.select(*DATASET_COLUMNS, "split")
        df.write.partitionBy("split").parquet(self.path_of(part))
        self.publish({"schema": df.schema.jsonValue(), "parts": [part]}, version)

    def location(self, split: str) -> str:
        """Return the current partition path for ``split``, usable by any Parquet reader."""
        return f"{self.path_of(self.published()['parts'][0])}/split={split}"

    def read(self) -> DataFrame:
        manifest = self.published()
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            filesystem.escape_glob(self.path_of(manifest["parts"][0]))
        )


class PlainDatasets(SplitRows):
    """``train.parquet`` and ``test.parquet`` in one folder, to exchange with other tools.

    Each may be a file or a folder of files. Columns are found by name, and ``week_start`` may be a timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.paths = {split: f"{folder}/{split}.parquet" for split in (TRAIN, TEST)}

    def write(self, df: DataFrame) -> None:
        """Write each row to the dataset named by its ``split`` column. Fail if either dataset already exists."""
        if existing_paths := [
            path for path in self.paths.values() if filesystem.exists(self.spark, path)
        ]:
            raise FileExistsError(f"{existing_paths[0]} exists already")
        for split, path in self.paths.items():
            filter_split(df, split).select(*DATASET_COLUMNS).write.parquet(path)

    def read(self) -> DataFrame:
        self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
        return self._read(TRAIN).union(self._read(TEST))

    def _read(self, split: str) -> DataFrame:
        path = self.paths[split]
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"There is no dataset at {path}")
        df = self.spark.read.parquet(filesystem.escape_glob(path))
        if missing_columns := [
            name for name in DATASET_COLUMNS if name not in df.columns
        ]:
            raise ValueError(f"{path} lacks the columns {missing_columns}")
        exprs = {
            "week_start": _WEEK_START_EXPR_BY_TYPE.get(
                dict(df.dtypes)["week_start"], "week_start"
            )
        }
        casts = (
            f"CAST({exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in DATASET_TYPES.items()
        )
        return df.selectExpr(*casts, f"'{split}' AS split")
