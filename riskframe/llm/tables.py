"""Reading the corpus tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def local_table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """A small table of the driver's, sent as Arrow data: executors start no Python worker to read it."""
    types = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 200, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` a few at a time, so that a worker never holds thousands of texts as objects.

    A slice has at most ``rows`` rows and, unless it is a single row, ``size`` bytes.
    """
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, rows)
            while part.num_rows > 1 and part.nbytes > size:
                part = part.slice(0, part.num_rows // 2)
            yield part
            at += part.num_rows


#: Spark's setting that removes the shuffle files of a query once it is done.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Nothing reads the shuffles behind it again, so they are removed at once: an operator of many
    steps then needs no more disk than its largest one.
    """
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a query takes the setting when it is made
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
