"""Train/test splits.

The keyed split hashes each row's key with the seed, so a row's side never
depends on partitioning, row order or how many copies of it exist. The
keyless split is Spark's ``randomSplit`` on a persisted input, so both sides
come from one draw. Tables without a key can also get stored row numbers, which
then serve as one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classifykit.functions.columns import split_fraction, split_is_train
from classifykit.session import shared_dir

IN_TRAIN = "in_train"
ROW_KEY = "__ck_row"


def hash_split(df: DataFrame, key: str, ratio: float = 0.7, seed: int = 42, with_u: bool = False) -> DataFrame:
    """Add ``in_train`` (u < ratio) and optionally ``u`` itself."""
    if not 0.0 < ratio < 1.0:
        raise ValueError("ratio must lie strictly between 0 and 1")
    out = df.withColumn("u", split_fraction(key, seed)) if with_u else df
    return out.withColumn(IN_TRAIN, (F.col("u") < F.lit(float(ratio))) if with_u else split_is_train(key, ratio, seed))


def train_test(df: DataFrame, key: str, ratio: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training rows (u < ratio) and test rows (u >= ratio) by key hash."""
    flag = split_is_train(key, ratio, seed)
    return df.filter(flag), df.filter(~flag)


def random_split(df: DataFrame, ratio: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Keyless seeded split with weights [ratio, 1 - ratio].

    The input is persisted first: ``randomSplit`` samples each partition
    twice, and both samples must see identical partitions for the sides to
    be disjoint and complete.
    """
    stable = df.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = stable.randomSplit([ratio, 1.0 - ratio], seed=int(seed))
    return train, test


def with_row_key(df: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``__ck_row``.

    Numbers depend on partitioning, so they are drawn once and written to the
    shared checkpoint folder: whoever reads the rows again, after a lost
    executor too, finds the same numbers.
    """
    folder = shared_dir(df.sparkSession, "keyed-rows")
    numbered = df.withColumn(ROW_KEY, F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    return df.sparkSession.read.schema(numbered.schema).parquet(folder)
