"""Scratch storage in the cluster's shared checkpoint folder, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterdeck.sources import files


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="meterdeck-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return files.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint folder and delete it on exit."""
    folder = scratch_folder(spark, label)
    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage and avoid recomputation when it is reused."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, such as fitted coefficients.

    Converting through Arrow produces a local relation, which can be read without Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
