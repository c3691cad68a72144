"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir


class Scratch:
    """Tables that one run of an operator writes and may drop again.

    They are Parquet folders below ``spark.checkpoint.dir``, so lineage ends at
    them and a lost executor costs only its running tasks.  ``drop`` removes
    nothing but a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = new_run_dir(spark, name)
        self.written: dict[str, str] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read from the files."""
        path = f"{self.base}/{name}"
        df.write.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step reads."""
        jvm = self.spark._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(conf).delete(path, True)
