"""Parsing the raw whitespace-separated sensor logs and remaining-life files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import RAW_COLUMNS
from fleetlife.plans.segments import POS, with_halo
from fleetlife.session import cut_lineage

# Why a line without any field is left out.
BLANK = "blank"
# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(line: Column) -> Column:
    """The line without white space (spaces, tabs, carriage returns) at either end."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def number(token: Column) -> Column:
    """A finite decimal number, or null for anything else (NaN and junk included)."""
    ok = token.rlike(NUMBER_PATTERN)
    value = F.when(ok, token.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def whole(token: Column) -> Column:
    """A number truncated toward zero, null when out of range or not a number."""
    return number(token).try_cast("long")


def parse_fields(values: Column) -> list[Column]:
    """The 26 reading columns from a line's parsed numbers; missing fields are
    null, extra ones ignored; keys are truncated toward zero."""
    out = []
    for i, name in enumerate(RAW_COLUMNS):
        v = F.get(values, i)
        out.append((v.try_cast("long") if name in ("engine_id", "cycle") else v).alias(name))
    return out


def parsed_numbers(line: Column) -> Column:
    """Every field of the line read as a number, in one array (parsed once per line)."""
    return F.transform(split_fields(line), number)


def split_fields(line: Column) -> Column:
    """The white-space separated fields of a trimmed line."""
    return F.split(trimmed(line), r"\s+")


@dataclass
class IngestedLogs:
    """``tagged`` has every line with the reason it is set aside for, if any; readings and
    quarantine are drawn from it."""

    readings: DataFrame
    quarantine: DataFrame
    tagged: DataFrame

    def write(self, out_dir: str) -> None:
        """Write all lines in one pass over the parse, as ``status=kept``,
        ``status=quarantined`` and ``status=blank`` under ``out_dir``."""
        status = (F.when(F.col("reason").isNull(), "kept").when(F.col("reason") == BLANK, "blank")
                  .otherwise("quarantined"))
        self.tagged.withColumn("status", status).write.partitionBy("status").parquet(out_dir)


def line_counts(stored: DataFrame) -> DataFrame:
    """Lines of the test split read, blank, kept and quarantined, from the written lines and
    their ``status``; the last three add up to the first."""
    found = stored.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    counts = found.select(F.col("status").alias("what"), "lines")
    return counts.unionAll(counts.agg(F.lit("read"), F.coalesce(F.sum("lines"), F.lit(0))))


def parse_test_logs(lines: DataFrame, prefix: str = "test_") -> IngestedLogs:
    """Typed readings from log lines ``(file_name, line_no, line)`` of the test split.

    Blank lines yield nothing.  Lines without a usable engine or a positive cycle
    go to the quarantine with the reason.  Engine numbers are local to each file.
    """
    values = (lines.filter(F.col("file_name").startswith(prefix))
              .select("file_name", F.col("line_no").cast("long").alias("line_no"), "line",
                      parsed_numbers(F.col("line")).alias("_v")))
    parsed = values.select("file_name", "line_no", "line", *parse_fields(F.col("_v")))
    reason = (F.when(F.coalesce(trimmed(F.col("line")), F.lit("")) == "", BLANK)
              .when(F.col("engine_id").isNull(), "no_engine_id")
              .when(F.col("cycle").isNull(), "no_cycle")
              .when(F.col("cycle") <= 0, "non_positive_cycle"))
    tagged = parsed.withColumn("reason", reason)
    readings = tagged.filter(F.col("reason").isNull()).select("file_name", "line_no", *RAW_COLUMNS)
    quarantine = (tagged.filter(F.col("reason").isNotNull() & (F.col("reason") != BLANK))
                  .select("file_name", "line_no", "line", "reason"))
    return IngestedLogs(readings, quarantine, tagged)


def ingest_test_logs(lines: DataFrame, prefix: str = "test_", checkpoint: bool = False) -> DataFrame:
    """Typed 26-column test readings with their file name and line number.

    Parsing a line costs far more than reading its numbers.  With ``checkpoint`` all lines are parsed
    once and written, for callers that go over the readings several times.
    """
    parsed = parse_test_logs(lines, prefix)
    if not checkpoint:
        return parsed.readings
    return cut_lineage(parsed.tagged.drop("line")).filter(F.col("reason").isNull()).select(*parsed.readings.columns)


def read_rul_labels(lines: DataFrame, prefix: str = "rul_", test_prefix: str = "test_") -> DataFrame:
    """One row per test engine: the k-th non-blank line of a remaining-life file is
    engine k of the test file with the matching name.

    Line ranks come from per-segment counts of each file, so one very long file
    is never numbered in a single task.
    """
    src = (lines.filter(F.col("file_name").startswith(prefix))
           .filter(F.length(trimmed(F.col("line"))) > 0)
           .select("file_name", F.col("line_no").cast("long").alias("line_no"), "line"))
    ranked, _ = with_halo(src, 0, ["line_no"], key="file_name", cycle="line_no")
    return ranked.select(
        F.concat(F.lit(test_prefix), F.expr(f"substring(file_name, {len(prefix) + 1})")).alias("test_file"),
        (F.col(POS) + 1).cast("long").alias("engine_id"),
        whole(trimmed(F.col("line"))).alias("rul"))


def read_sensor_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings from whitespace-separated text files (no header, 26 fields).

    Reads line by line, so files split across tasks.  Lines without a usable
    engine or cycle are dropped; use :func:`parse_test_logs` on a line table to
    keep provenance and a quarantine.
    """
    lines = spark.read.text(path)
    values = (lines.filter(F.length(trimmed(F.col("value"))) > 0)
              .select(parsed_numbers(F.col("value")).alias("_v")))
    parsed = values.select(*parse_fields(F.col("_v")))
    return parsed.filter(F.col("engine_id").isNotNull() & (F.col("cycle") > 0))



def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a line table ``(file_name, line_no, line)``.

    Files are read line by line and split across tasks.  A line's number comes
    from its file block's start offset and its position in the block: blocks
    are ranked per file from per-block counts, so no file is numbered in a
    single task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"))
    ranked, _ = with_halo(lines, 0, ["_block", "_mid"], key="file_name", cycle="_block", size=1)
    return ranked.select("file_name", (F.col(POS) + 1).cast("long").alias("line_no"), "line")


def read_rul_file(spark: SparkSession, path: str) -> DataFrame:
    """Remaining-life labels from ``rul_*`` text files, one row per test engine."""
    return read_rul_labels(read_log_lines(spark, path))


# Reference SQL (DuckDB) of the two readers over the line table.
def _ingest_sql() -> str:
    tok = "regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+')"
    num = ("CASE WHEN regexp_full_match(t[{i}], '" + NUMBER_PATTERN.strip("^$")
           + "') THEN TRY_CAST(t[{i}] AS DOUBLE) END")
    cols = []
    for i, name in enumerate(RAW_COLUMNS, start=1):
        n = num.format(i=i)
        cols.append(f"TRY_CAST(trunc({n}) AS BIGINT) AS {name}" if name in ("engine_id", "cycle")
                    else f"{n} AS {name}")
    return f"""
WITH s AS (SELECT file_name, line_no, {tok} AS t FROM log_lines
           WHERE starts_with(file_name, 'test_')
             AND length(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) > 0),
p AS (SELECT file_name, line_no, {", ".join(cols)} FROM s)
SELECT * FROM p WHERE engine_id IS NOT NULL AND cycle > 0
"""


INGEST_TEST_LOGS_SQL = _ingest_sql()

READ_RUL_LABELS_SQL = """
WITH s AS (SELECT file_name, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS v FROM log_lines
           WHERE starts_with(file_name, 'rul_') AND length(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) > 0)
SELECT 'test_' || substr(file_name, 5) AS test_file,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS BIGINT) AS engine_id,
       TRY_CAST(trunc(CASE WHEN regexp_full_match(v, '""" + NUMBER_PATTERN.strip("^$") + """')
                           THEN TRY_CAST(v AS DOUBLE) END) AS BIGINT) AS rul
FROM s
"""

LABEL_TEST_SPLIT_SQL = f"""
WITH r AS ({INGEST_TEST_LOGS_SQL}), l AS ({READ_RUL_LABELS_SQL}),
m AS (SELECT file_name, engine_id, max(cycle) AS mc FROM r GROUP BY file_name, engine_id),
j AS (SELECT r.file_name, r.line_no, r.engine_id, r.cycle, CAST(l.rul + m.mc - r.cycle AS BIGINT) AS rul
      FROM r JOIN m USING (file_name, engine_id)
      LEFT JOIN l ON l.test_file = r.file_name AND l.engine_id = r.engine_id)
SELECT *, CAST(least(rul, 125) AS BIGINT) AS rul_capped,
       CASE WHEN least(rul, 125) < 25 THEN 'Critical' WHEN least(rul, 125) < 50 THEN 'Severe'
            WHEN least(rul, 125) < 100 THEN 'Moderate' WHEN least(rul, 125) < 125 THEN 'Early'
            WHEN rul IS NOT NULL THEN 'Healthy' END AS health_stage
FROM j
"""
