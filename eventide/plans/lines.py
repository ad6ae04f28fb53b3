"""Jobs over order lines as text (table ``order_lines``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.functions.parsing import strict_int
from eventide.operators import transforms
from eventide.session import path_exists, work_dir
from eventide.sources.tables import read_table

TABLE = "order_lines"
HIGH_AMOUNT = 400


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return drop_copies(read_table(spark, folder, TABLE), ["seq"])


def classify(lines_df: DataFrame, threshold: int = HIGH_AMOUNT) -> DataFrame:
    """Parse 'id,amount' and label ``id:high`` when amount > threshold, else
    ``id:low``.  Adds ``result`` and ``error`` (null_line, no_comma,
    bad_amount); fields after the second are ignored."""
    line = F.col("line")
    has_comma = F.instr(line, ",") > 0
    order_id = F.substring_index(line, ",", 1)
    amount_text = F.substring_index(F.substring(line, F.instr(line, ",") + 1, 1 << 30), ",", 1)
    amount = strict_int(amount_text)
    error = (F.when(line.isNull(), F.lit("null_line"))
             .when(~has_comma, F.lit("no_comma"))
             .when(amount.isNull(), F.lit("bad_amount")))
    label = F.when(amount > threshold, F.lit("high")).otherwise(F.lit("low"))
    return (lines_df.withColumn("error", error)
            .withColumn("result", F.when(error.isNull(), F.concat(order_id, F.lit(":"), label))))


def classify_order_lines(spark: SparkSession, folder: str,
                         record_sink: Callable[[DataFrame], None] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Classify every line; good results go to ``record_sink`` (default: the
    ``output=results`` folder), unparseable lines to ``output=quarantine``
    with their reason.  One pass over the input writes both outputs in one
    job.  Returns the results."""
    base = out_dir or work_dir(spark, "classify_order_lines")
    parsed = classify(lines(spark, folder))
    good = F.col("error").isNull()
    (parsed.select("seq", "result", F.when(~good, F.col("line")).alias("line"),
                   F.col("error").alias("reason"),
                   F.when(good, F.lit("results")).otherwise(F.lit("quarantine")).alias("output"))
     .write.mode("errorifexists").partitionBy("output").parquet(base))
    results = _output(spark, base, "results", "seq long, result string")
    if record_sink is not None:
        record_sink(results)
    return results


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines a classification run set aside, with their reason."""
    return _output(spark, base, "quarantine", "seq long, line string, reason string")


def _output(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    path = f"{base}/output={name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def flat_map_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-null line twice: as it is, then with '!' appended."""
    ls = lines(spark, folder).where(F.col("line").isNotNull())
    return transforms.flat_map(ls, transforms.suffix_pair(F.col("line")), ["seq"])


def udtf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user function turning one line into any number of rows: its
    comma-separated fields, with their positions."""
    ls = lines(spark, folder).where(F.col("line").isNotNull())
    return transforms.flat_map_rows(ls, lambda line: F.split(line, ",", -1), ["seq"],
                                    inputs=["line"], out_col="field")


def numbered_fields(line: str | None) -> Iterator[tuple[int, str]]:
    """The comma-separated fields of a line with their positions; null has none."""
    return enumerate([] if line is None else line.split(","))


def line_fields_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of each line by a Python table function called in SQL."""
    spark.udtf.register("numbered_fields", transforms.table_function(
        numbered_fields, "pos int, field string"))
    return spark.sql("SELECT seq, pos, field FROM {lines}, LATERAL numbered_fields(line)",
                     lines=lines(spark, folder))


# DuckDB statements stating what the jobs above return (independent checks).

CLASSIFY_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT seq, line FROM order_lines
           WHERE line IS NOT NULL AND strpos(line, ',') > 0),
p AS (SELECT seq, split_part(line, ',', 1) AS id, split_part(line, ',', 2) AS amount_text FROM l)
SELECT seq, id || ':' || CASE WHEN TRY_CAST(amount_text AS INTEGER) > 400 THEN 'high'
  ELSE 'low' END AS result
FROM p
WHERE regexp_full_match(amount_text, '[+-]?[0-9]+') AND TRY_CAST(amount_text AS INTEGER) IS NOT NULL
"""

FLAT_MAP_SUFFIX_SQL = """
WITH l AS (SELECT DISTINCT seq, line FROM order_lines WHERE line IS NOT NULL)
SELECT seq, 0 AS pos, line AS value FROM l UNION ALL SELECT seq, 1, line || '!' FROM l
"""

UDTF_FLAT_MAP_SQL = """
SELECT seq, (generate_subscripts(string_split(line, ','), 1) - 1)::INTEGER AS pos,
  unnest(string_split(line, ',')) AS field
FROM (SELECT DISTINCT seq, line FROM order_lines WHERE line IS NOT NULL) l
"""
