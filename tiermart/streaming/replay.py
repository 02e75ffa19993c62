"""Replay historical records through a stream to backfill its tables before live files arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from tiermart.functions.dates import day_of
from tiermart.sources.landing import staged_groups
from tiermart.storage import files
from tiermart.streaming.feed import Feed


def replay_history(
    records: DataFrame,
    feed: Feed,
    start_query: Callable[[Feed], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Publish all `records` to the feed in chunks of whole `landed_at` dates, oldest first.

    The query is started for each chunk and terminates after processing it, so each subsequent
    chunk restarts it from its checkpoint. The feed must have no `interval`.
    """
    epoch_day = unix_date(day_of("landed_at"))
    min_day, max_day = records.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if min_day is None:
        # Write an empty file so that the query still creates its tables.
        records.write.parquet(f"{feed.folder}/history-0")
        start_query(feed).awaitTermination()
        return

    chunk_expr = floor((epoch_day - min_day) * num_chunks / (max_day - min_day + 1))
    chunked_records = records.withColumn("_instalment", chunk_expr)
    with staged_groups(
        chunked_records, "_instalment", f"{feed.folder}-staging", few=True
    ) as staged:
        for chunk_id in sorted(staged, key=int):
            files.publish(
                feed.spark, staged[chunk_id], f"{feed.folder}/history-{chunk_id}"
            )
            start_query(feed).awaitTermination()
