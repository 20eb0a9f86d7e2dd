"""Page health as a stateful stream: each extract's completeness kept up to date.

Pages are grouped by extract and folded into per-extract state with
``applyInPandasWithState``: the state holds one small summary per page number
(bad, whether all copies had a next link or none had, record count), so it is
bounded by the extract's page count, never by the data. Every batch emits the
current summary of each touched extract; the result table keeps the newest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialbridge.sources import pages as page_source
from trialbridge.session import exists
from trialbridge.streaming.common import checkpoint_dir, read_stream, run_until_caught_up

OUTPUT_SCHEMA = ("extract_id long, page_count int, record_count long, first_bad_page int, complete boolean, "
                 "version long")
STATE_SCHEMA = ("page_no array<int>, bad array<boolean>, all_null array<boolean>, all_set array<boolean>, "
                "records array<long>, version long")


def _page_rows(pages: DataFrame) -> DataFrame:
    bad = (F.col("http_status") != 200) | (F.coalesce(F.size("errors"), F.lit(0)) > 0)
    return pages.select("extract_id", "page_no", bad.alias("bad"), F.col("next_page").isNull().alias("next_null"),
                        F.coalesce(F.size(F.col("data.id")), F.lit(0)).cast("long").alias("n"))


def _summarize(extract_id: int, summary: dict, version: int) -> pd.DataFrame:
    pages = sorted(summary)
    page_count = len(pages)
    bad = [p for p in pages if summary[p][0]]
    max_page = pages[-1]
    complete = (not bad and pages[0] == 1 and max_page == page_count and summary[max_page][1]
                and sum(1 for p in pages if summary[p][2]) == page_count - 1)
    return pd.DataFrame([{
        "extract_id": extract_id, "page_count": page_count,
        "record_count": int(sum(summary[p][3] for p in pages)),
        "first_bad_page": min(bad) if bad else None, "complete": bool(complete), "version": version}]
    ).astype({"first_bad_page": "Int32", "page_count": "int32"})


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    summary: dict[int, list] = {}
    version = 0
    if state.exists:
        page_no, bad, all_null, all_set, records, version = state.get
        for p, b, an, aset, r in zip(page_no, bad, all_null, all_set, records):
            summary[int(p)] = [bool(b), bool(an), bool(aset), int(r)]
    for pdf in batches:
        for p, b, nn, n in zip(pdf["page_no"], pdf["bad"], pdf["next_null"], pdf["n"]):
            p = int(p)
            if p in summary:
                s = summary[p]
                summary[p] = [s[0] or bool(b), s[1] and bool(nn), s[2] and not bool(nn), max(s[3], int(n))]
            else:
                summary[p] = [bool(b), bool(nn), not bool(nn), int(n)]
    version += 1
    pages = sorted(summary)
    state.update((pages, [summary[p][0] for p in pages], [summary[p][1] for p in pages],
                  [summary[p][2] for p in pages], [summary[p][3] for p in pages], version))
    yield _summarize(int(key[0]), summary, version)


def start(spark: SparkSession, pages_path: str, out_root: str, max_files_per_trigger: int | None = None):
    """Start the stream over landed pages; it processes what has landed, then stops."""
    stream = _page_rows(read_stream(spark, pages_path, page_source.PAGE_SCHEMA, max_files_per_trigger))
    updates = stream.groupBy("extract_id").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_root, "updates", f"batch={batch_id}"))

    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir(out_root)).trigger(availableNow=True).start())


def result(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest summary of every extract seen so far."""
    path = os.path.join(out_root, "updates")
    if not exists(spark, path):
        return spark.createDataFrame([], OUTPUT_SCHEMA).drop("version")
    updates = spark.read.schema(OUTPUT_SCHEMA).parquet(os.path.join(path, "batch=*"))
    return (updates.groupBy("extract_id").agg(F.max_by(F.struct(*[c for c in updates.columns]), "version").alias("r"))
            .select("r.extract_id", "r.page_count", "r.record_count", "r.first_bad_page", "r.complete"))


def run(spark: SparkSession, pages_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until it has caught up, then return each extract's summary."""
    run_until_caught_up(start(spark, pages_path, out_root, max_files_per_trigger))
    return result(spark, out_root)
