"""Tables staged between the steps of a job, in the folder all executors share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import new_run_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    The copy cuts lineage without depending on any executor: a later step that
    loses an executor rereads files, and never repeats the work before them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(column: str | Column) -> Column:
    """The text of a column: empty for null, malformed UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
