"""JSON-lines review deliveries: validate, parse, quarantine and ingest.

A delivered line loads when, after one leading byte-order mark is dropped,
it is a single JSON object whose known keys hold values of their schema
type or null.  Doubles take any JSON number, bigints only integers,
booleans only true/false, strings only strings, and ``images`` only a list
of strings.  Missing keys give null; unknown keys are ignored.  A line that
does not load is kept aside with its reason:

* ``blank`` - empty or only white space;
* ``not_json`` - not one valid JSON value (truncated, HTML, other text);
* ``not_object`` - valid JSON but not an object;
* ``type_mismatch`` - an object with a known key of the wrong type.

Parsing uses Spark's VARIANT type, so every check runs inside the JVM.  The
line is wrapped in ``[...]`` before parsing, which makes trailing content
after a first value (a second object, stray text) fail as it should.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.schema import FEED_FIELDS, FEED_RECORD_COLUMNS
from revlens.sources.tables import ROW_FILE, ROW_INDEX

REASONS = ("blank", "not_json", "not_object", "type_mismatch")

# Variant type names each schema type accepts (VOID is JSON null).
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ACCEPTED = {
    "double": _INTEGER_KINDS + ("DOUBLE", "FLOAT"),
    "bigint": _INTEGER_KINDS,
    "boolean": ("BOOLEAN",),
    "string": ("STRING",),
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>"),
}

_COLUMN_OF_KEY = {"timestamp": "ts_epoch"}

RAW_TABLE_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("ts_epoch", T.LongType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("category", T.StringType()),
])


def category_of(path: Column) -> Column:
    """Category = file name without folders and the ``.jsonl`` suffix."""
    return F.regexp_extract(path, r"([^/]+)\.jsonl$", 1)


def _shape_ok(shape: Column, kind: str) -> Column:
    """Whether a member's variant type name fits the schema type (null = key absent)."""
    accepted = shape.isin(*_ACCEPTED[kind], "VOID")
    if kind == "double":
        accepted = accepted | shape.startswith("DECIMAL")
    return shape.isNull() | accepted


def check_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` (null for a loadable line) and the parsed record struct ``_rec``.

    ``_rec`` is meaningful only where ``reason`` is null.  The work is
    staged so that each line is parsed once and each member's type is read
    once.
    """
    text = F.regexp_replace(F.col(body), "^\\x{FEFF}", "")
    # The line is parsed as the first element of an array whose second is the line's own
    # hash.  A line with anything behind its value puts something else there.
    # The parse is bound through a one-element inline (a generator).  A
    # later filter on the outcome then stays above it; otherwise the
    # optimizer would push the filter down and repeat the parse once for
    # every reference in the condition.
    parsed = F.struct(text.rlike(r"(?U)^\s*$").alias("_blank"),
                      F.md5(text).alias("_end"),
                      F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
                      .alias("_wrapped"))
    staged = lines.select("*", F.inline(F.array(parsed)))
    staged = staged.withColumn("_first", F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")) \
        .withColumn("_closed", F.try_variant_get(F.col("_wrapped"), "$[1]", "string")
                    .eqNullSafe(F.col("_end"))) \
        .drop("_wrapped", "_end")
    first = F.col("_first")
    staged = staged.withColumn("_shapes", F.struct(
        F.schema_of_variant(first).alias("_self"),
        *[F.schema_of_variant(F.try_variant_get(first, f"$.{name}", "variant")).alias(name)
          for name, _ in FEED_FIELDS]))
    types_ok = None
    for name, kind in FEED_FIELDS:
        ok = _shape_ok(F.col(f"_shapes.{name}"), kind)
        types_ok = ok if types_ok is None else (types_ok & ok)
    reason = (F.when(F.col("_blank"), "blank")
              .when(first.isNull() | ~F.col("_closed"), "not_json")
              .when(~F.col("_shapes._self").startswith("OBJECT"), "not_object")
              .when(~types_ok, "type_mismatch"))
    record = F.struct(*[
        F.try_variant_get(first, f"$.{name}", kind).alias(_COLUMN_OF_KEY.get(name, name))
        for name, kind in FEED_FIELDS])
    return (staged.withColumn("reason", reason).withColumn("_rec", record)
            .drop("_blank", "_first", "_closed", "_shapes"))


def loaded_records(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Rows of loadable lines: ``keep`` columns, then the typed review fields."""
    fields = [c for c in FEED_RECORD_COLUMNS if c != "category"]
    return checked.filter(F.col("reason").isNull()).select(
        *keep, *[F.col(f"_rec.{c}").alias(c) for c in fields])


def read_review_json(feed: DataFrame) -> DataFrame:
    """Typed review records of the ``.jsonl`` lines of a feed table, one per loaded line."""
    lines = feed.filter(F.col("source_file").endswith(".jsonl"))
    checked = check_lines(lines).withColumn("category", category_of(F.col("source_file")))
    return loaded_records(checked, ["line_id", "category"])


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """Every ``.jsonl`` line that does not load, with its reason and unchanged body."""
    lines = feed.filter(F.col("source_file").endswith(".jsonl"))
    return (check_lines(lines).filter(F.col("reason").isNotNull())
            .select("line_id", "source_file", "line_no", "reason", "body"))


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Quarantined lines per category, UTC arrival day and reason, beside all lines delivered."""
    lines = feed.filter(F.col("source_file").endswith(".jsonl"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    counts = (check_lines(lines).groupBy(category_of(F.col("source_file")).alias("category"),
                                         day.alias("day"), "reason")
              .agg(F.count(F.lit(1)).alias("lines")))
    # A category's day has a handful of reasons, so the window holds few rows.
    delivered = F.sum("lines").over(Window.partitionBy("category", "day"))
    return counts.withColumn("delivered_lines", delivered).filter(F.col("reason").isNotNull())


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines of every ``*.jsonl`` file under ``landing_dir`` (``.jsonl.part`` is skipped)."""
    return (spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.jsonl")
            .option("recursiveFileLookup", "true").text(landing_dir)
            .select(F.col("value").alias("body"),
                    F.col("_metadata.file_path").alias("source_file")))


def read_jsonl(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed review records of every loadable line under ``landing_dir``, with ``category``.

    Lines that do not load are left out; ``quarantine_lines`` or the
    ingest's quarantine table keep them.
    """
    checked = check_lines(read_landing_lines(spark, landing_dir))
    return loaded_records(checked.withColumn("category", category_of(F.col("source_file"))),
                          ["category"])


def _raw_rows(checked: DataFrame) -> DataFrame:
    loaded = loaded_records(checked.withColumn("category", category_of(F.col("source_file"))),
                            ["category"])
    return loaded.select(F.monotonically_increasing_id().alias("review_id"),
                         *[c for c in RAW_TABLE_SCHEMA.fieldNames() if c != "review_id"])


def read_raw_table(spark: SparkSession, raw_dir: str, row_identity: bool = False) -> DataFrame:
    """Read a raw table written by the ingest; ``category`` comes from the folder names.

    ``row_identity`` adds each row's file and position, as ``read_reviews`` does.
    """
    df = spark.read.schema(RAW_TABLE_SCHEMA).parquet(raw_dir)
    if row_identity:
        df = df.select("*", F.col("_metadata.file_path").alias(ROW_FILE),
                       F.col("_metadata.row_index").alias(ROW_INDEX))
    return df


def rows_per_category(raw: DataFrame) -> DataFrame:
    return raw.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def ingest_review_files(spark: SparkSession, landing_dir: str, raw_dir: str,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Load the landing folder into the raw Parquet table, partitioned by category.

    Lines that do not load go to ``quarantine_dir`` when given.  The raw table
    is replaced as a whole after that and gets its completion marker last, so
    a run that stops in between is repeated and loses no line.
    Returns rows loaded per category, read back from the written table.
    ``review_id`` numbers the loaded rows of this ingest.
    """
    checked = check_lines(read_landing_lines(spark, landing_dir))
    if quarantine_dir:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        (checked.filter(F.col("reason").isNotNull())
         .select("source_file", "reason", "body")
         .write.mode("overwrite").parquet(quarantine_dir))
    (_raw_rows(checked).write.mode("overwrite").option("compression", "snappy")
     .partitionBy("category").parquet(raw_dir))
    if quarantine_dir:
        checked.unpersist()
    return rows_per_category(read_raw_table(spark, raw_dir))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def has_landing_files(spark: SparkSession, landing_dir: str) -> bool:
    if not path_exists(spark, landing_dir):
        return False
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.jsonl")
               .option("recursiveFileLookup", "true").load(landing_dir).select("path"))
    return len(listing.take(1)) > 0


def resume_ingest(spark: SparkSession, landing_dir: str, raw_dir: str,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Re-runnable ingest.

    * no ``.jsonl`` input: nothing changes and no rows are returned;
    * a complete raw table (its ``_SUCCESS`` marker exists): nothing changes;
    * a missing or incomplete raw table: it is replaced by a fresh ingest.

    Returns rows per category of the raw table after the run.
    """
    empty = spark.createDataFrame([], "category string, rows bigint")
    if not has_landing_files(spark, landing_dir):
        return empty
    if path_exists(spark, f"{raw_dir}/_SUCCESS"):
        return rows_per_category(read_raw_table(spark, raw_dir))
    return ingest_review_files(spark, landing_dir, raw_dir, quarantine_dir)
