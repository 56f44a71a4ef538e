"""Query output locations: under the caller's ``target`` folder if given, otherwise a new location for each run."""

from pyspark.sql import SparkSession

from tillwise.sources.folders import Folder
from tillwise.sources.scratch import new_scratch_folder
from tillwise.sources.warehouse import Warehouse


def folder(spark: SparkSession, target: str | None, name: str) -> Folder:
    return Folder(spark, target) / name if target else new_scratch_folder(spark, name)


def get_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, root=target) if target else Warehouse.fresh(spark)
