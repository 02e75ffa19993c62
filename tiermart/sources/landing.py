"""Write raw copies of source data to the landing zone."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct

from tiermart.schemas import to_ddl
from tiermart.sources.watermarks import get_change_time
from tiermart.storage import files
from tiermart.storage.table import COMPRESSION

_SET_ASIDE = "set_aside"
# Spark can't split a Parquet row group, and by default it writes millions of rows to each.
_ROWS_PER_STAGED_FILE = 100_000


@dataclass(frozen=True)
class LandingResult:
    """Metadata of a completed copy. `latest_change` is its maximum watermark value, if any."""

    folder: str
    schema: str
    rows: int
    rows_set_aside: int
    latest_change: datetime | None

    def read(self, spark: SparkSession, set_aside: bool = False) -> DataFrame:
        """Read the accepted records, or the rejected ones if `set_aside` is true."""
        landed_df = spark.read.schema(f"{self.schema}, {_SET_ASIDE} boolean").parquet(
            self.folder
        )
        return landed_df.filter(col(_SET_ASIDE) == set_aside).drop(_SET_ASIDE)


def land(
    rows: DataFrame,
    folder: str,
    watermark_column: str | None = None,
    set_aside: Column | bool = False,
) -> LandingResult:
    """Idempotently copy `rows` to `folder` in one pass, flagging `set_aside` matches as rejected.

    The flag is a regular column: partitioning by it would make each task buffer and sort its rows.

    The manifest, `_receipt.json`, is written last. A restart that finds it reuses the copy, even
    if the source has since changed; otherwise it writes a new copy next to the abandoned one.
    """
    spark = rows.sparkSession
    manifest_path = f"{folder}/_receipt.json"
    if not files.exists(spark, manifest_path):
        data_folder = files.ManagedFolder(spark, folder, "copy-")
        observation = Observation()
        changed_at = (
            get_change_time(rows, watermark_column) if watermark_column else lit(None)
        )
        rows.withColumn(_SET_ASIDE, lit(set_aside)).observe(
            observation,
            count_if(~col(_SET_ASIDE)).alias("rows"),
            count_if(_SET_ASIDE).alias("rows_set_aside"),
            F.max(changed_at).cast("string").alias("latest"),
        ).write.parquet(data_folder.path, compression=COMPRESSION)
        manifest = {
            "copy": data_folder.name,
            "schema": to_ddl(dict(rows.dtypes)),
            **observation.get,
        }
        files.write_text_atomically(spark, manifest_path, json.dumps(manifest))

    manifest = json.loads(files.read_text(spark, manifest_path))
    data_folder = manifest.pop("copy")
    max_watermark = manifest.pop("latest")
    latest_change = max_watermark and datetime.fromisoformat(max_watermark)
    return LandingResult(
        f"{folder}/{data_folder}", **manifest, latest_change=latest_change
    )


@contextmanager
def staged_groups(
    rows: DataFrame, label: str, parent: str, *, few: bool = False
) -> Iterator[dict[str, str]]:
    """Stage `rows` under `parent`, partitioned by the `label` column.

    Yields a mapping of label value to folder, ready to be published to a final path. Unpublished
    folders are deleted on exit. The files don't contain the label column.

    By default this runs one job whose tasks buffer and sort their rows by label. Set `few` for a
    few large groups: each is written in its own pass without buffering, to small files that
    distribute evenly across read tasks.
    """
    spark = rows.sparkSession
    staging = files.ManagedFolder(spark, parent, "staged-")
    try:
        if few:
            for (value,) in rows.agg(collect_set(struct(label))).first()[0]:
                group_df = rows.filter(col(label).eqNullSafe(value)).drop(label)
                writer = group_df.write.option(
                    "maxRecordsPerFile", _ROWS_PER_STAGED_FILE
                )
                writer.parquet(f"{staging.path}/{label}={value}")
        else:
            rows.write.partitionBy(label).parquet(staging.path)
        yield {
            name.removeprefix(f"{label}="): f"{staging.path}/{name}"
            for name in files.list_names(spark, staging.path)
            if name.startswith(f"{label}=")
        }
    finally:
        staging.remove()
