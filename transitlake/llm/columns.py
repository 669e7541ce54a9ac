"""Row-wise text functions as Arrow column functions.

``text_function`` turns a plain Python function ``text -> value`` into a
column expression.  Spark partitions the work and keeps every other column
of the row, so operators built on it accept extra columns of any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from transitlake.llm.components import written
from transitlake.session import new_run_folder, ship_package

#: Texts that a Python worker gets at once; they may be long.
TEXTS_PER_BATCH = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors, and keep the batches sent to Python workers small."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def text_function(function: Callable, returns: str | DataType) -> Callable[[Column], Column]:
    """A column function that calls ``function(text)`` for each row; a NULL text arrives as ''."""
    kind = _parse_datatype_string(returns) if isinstance(returns, str) else returns
    arrow = to_arrow_type(kind)

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([function(t or "") for t in texts.to_pylist()], arrow)

    return F.arrow_udf(batches, kind)



def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, doc_id: str = "doc_id",
                    text: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """About ``size`` different texts of each label (0 or 1) as ``(text, label)``, and how many each label has.

    Texts are chosen by their hash, so the choice is spread over the table and
    the same in every run, and copies of a text count once.  Only hashes are
    shuffled; the ids of the sample, few by its bound, then pick the texts.
    """
    places = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("place"))
    wanted = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    different = written(places.join(wanted, "id").groupBy("label", "place").agg(F.min("id").alias("id")),
                        f"{new_run_folder(docs.sparkSession, 'labelled_sample')}/texts")
    counts = {r.label: r["count"] for r in different.groupBy("label").count().collect()}
    taken = F.lit(False)
    for value, n in counts.items():
        taken = taken | ((F.col("label") == value) & (F.pmod("place", F.lit(1 << 40)) < int((1 << 40) * min(1.0, size / n))))
    chosen = different.where(taken).select("id", "label")
    sample = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    return sample.select("text", "label"), counts
