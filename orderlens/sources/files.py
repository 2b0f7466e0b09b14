"""Questions to the file system that Spark itself reads and writes through."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
