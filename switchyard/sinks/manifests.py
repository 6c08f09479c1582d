"""One JSON document per manifest location.

Documents come as rows, each a piece of JSON text, and are written line by
line through Spark's committer into a fresh staging folder, partitioned by
location.  The committed part files are then moved to their
exact keys with the Hadoop file system API, so a rerun replaces exactly the
locations it writes and leaves all others in place.  Only file names pass
through the driver, never document contents.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARALLEL_RENAMES = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_manifests(fragments: DataFrame, root: str, order: tuple[str, ...] = ()) -> list[str]:
    """Write one JSON document per ``location`` to ``<root>/<location>``, a line per row.

    ``text`` of a row is a piece of JSON; the rows of a location are sorted by
    ``order`` and get a comma where the JSON needs one.  Sorting spills to
    disk and lines are written one by one, so a document may be far larger
    than a task's memory.  Returns the written locations; with no rows nothing
    is touched.
    """
    spark = fragments.sparkSession
    root = root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    # Null locations have no place to go; the type must not be nullable, or
    # Spark's writer sorts once more and may mix up a document's lines.
    rows = fragments.where(F.col("location").isNotNull()).withColumn("location", F.coalesce("location", F.lit("")))
    ordered = Window.partitionBy("location").orderBy(*order or [F.lit(0)])
    before = F.lag("text").over(ordered)
    joined = ~before.rlike(r"[\[{,]\z") & ~F.col("text").rlike(r"\A[\]}]")
    lines = rows.withColumn("text", F.when(joined, F.concat(F.lit(","), "text")).otherwise(F.col("text")))
    lines.sortWithinPartitions("location", *order).select("location", "text").write.partitionBy("location").text(staging)
    fs, staging_path, jvm = _fs(spark, staging)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        staging_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename_options = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename_options, 1)
    overwrite[0] = rename_options.OVERWRITE
    if not fs.exists(staging_path):
        return []

    def publish(part) -> str:
        location = unquote(part.getParent().getName()[len("location="):])
        target = jvm.org.apache.hadoop.fs.Path(f"{root}/{location}")
        fs.mkdirs(target.getParent())
        # Replace the document at its key in one rename (no separate delete).
        context.rename(part, target, overwrite)
        return location

    # One listing call for all committed documents, then one rename each;
    # a rename mostly waits for the store, so many run at once.
    parts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/location=*/part-*")) or []
    with ThreadPoolExecutor(max_workers=PARALLEL_RENAMES) as pool:
        written = list(pool.map(publish, [status.getPath() for status in parts if status.getLen() > 0]))
    # The staging folder was created above by this call.
    fs.delete(staging_path, True)
    return sorted(written)


def list_manifests(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Locations below ``root`` that match a glob ``pattern``."""
    root = root.rstrip("/")
    fs, path, _ = _fs(spark, f"{root}/{pattern}")
    base = _fs(spark, root)[1].toUri().getPath()
    return sorted(s.getPath().toUri().getPath()[len(base) + 1:] for s in fs.globStatus(path) or [])


def read_manifests(spark: SparkSession, root: str, locations: list[str]) -> DataFrame:
    """Read written manifests back: ``location`` and the document text."""
    from switchyard.sources.documents import relative_key

    root = root.rstrip("/")
    if not locations:
        return spark.createDataFrame([], "location string, document string")
    paths = [f"{root}/{loc}" for loc in locations]
    docs = spark.read.option("wholetext", "true").text(paths)
    # File URIs are percent-encoded (a use case may contain spaces).
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return docs.select(relative_key(decoded, root).alias("location"), F.col("value").alias("document"))
