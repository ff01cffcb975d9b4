"""Tables written between the steps of a job, and repeatable bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.settings import fresh_folder, table_path

_HASH_STEPS = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Later steps read the written rows, so an expensive step runs once however
    often its result is used, and a lost executor costs only a new read.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_share(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of all keys, always the same ones.

    The choice depends on the key alone, so it needs no ordering and no task
    that sees every row.
    """
    bound = share if isinstance(share, Column) else F.lit(float(share))
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_HASH_STEPS)) < bound * _HASH_STEPS
