"""CSV sinks and folder scans.

* :func:`write_csv_with_na` writes a table as header-led CSV files with
  missing values as ``NA`` and timestamps as ``YYYY-MM-DD HH:MM:SS[.ffffff]``.
* :func:`scan_csv_lines` reads a folder of CSV files in one scan, one row
  per line with its file's relative path, 1-based line number and fields.
* :func:`parse_csv_lines` aligns fields by each file's own header, types them
  and flags bad lines with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType, TimestampNTZType

from hailstat.session import written_table

# The inside of a quoted field, where a quote is written twice; a field without its closing quote ends with the line.
QUOTED = r'"((?:[^"]++|"")*+)'
# A comma and the field after it.
NEXT_FIELD = f',({QUOTED}(?:"[^,]*|$)|[^,]*)'


def timestamp_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' (trailing zeros trimmed) only when the fraction is nonzero."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(c.isNull(), F.lit(None)).when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def write_csv_with_na(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header; NULL and NaN as ``NA``; doubles in round-trip form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast("double"))
        if isinstance(f.dataType, TimestampNTZType):
            c = timestamp_text(c)
        cols.append(c.alias(f.name))
    (df.select(*cols).write.mode("errorifexists").option("header", True).option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_with_na(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header-led CSV files written with ``NA`` for missing values into ``schema``.

    Timestamps are read as text and cast, which accepts both whole seconds
    and fractions.
    """
    as_text = StructType([
        f if not isinstance(f.dataType, TimestampNTZType) else StructField(f.name, StringType(), True)
        for f in schema.fields
    ])
    raw = (spark.read.schema(as_text).option("header", True).option("nullValue", "NA")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(*[
        F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
        else F.col(f.name) for f in schema.fields
    ])


def file_stem(path: Column) -> Column:
    """File name without '.csv', URL-decoded (a literal '+' is kept)."""
    name = F.regexp_extract(path, r"([^/]+)\.csv$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def scan_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every ``*.csv`` file below ``folder``: source_path, line_no, fields.

    Spark cuts large files into blocks, so many tasks can read one file.  A
    line's number is its place in its block plus the lines of the blocks before.
    The lines are split once and stored below the checkpoint folder.  The
    trailing newline of a file does not make an extra line.
    """
    root = folder.rstrip("/")
    lines = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv", lineSep="\n")
    lines = written_table(lines.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), csv_fields(F.regexp_replace("value", "\r$", "")).alias("fields")), "lines")
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    rel = F.url_decode(F.replace(F.regexp_replace("_file", r"^.*?" + _escape(root.split("://")[-1]) + "/", ""),
                                 F.lit("+"), F.lit("%2B")))
    return lines.join(blocks, ["_file", "_block"]).select(
        rel.alias("source_path"), (F.col("_id") + F.col("_shift") + 1).alias("line_no"), "fields")


def csv_fields(line: Column) -> Column:
    """The fields of one line with standard quoting: commas inside quotes belong to the field."""
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(NEXT_FIELD), F.lit(1)), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def _unquote(field: Column) -> Column:
    inside = F.regexp_extract(field, "^" + QUOTED, 1)
    after = F.substring(field, F.length(inside) + 3, F.length(field))  # text behind the closing quote stays as it is
    return F.when(field.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(field)


def check_headers(lines: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if a file's header lacks a column of ``schema``, naming the file and the columns."""
    expected = F.array(*[F.lit(c) for c in schema.fieldNames()])
    missing = F.array_except(expected, F.transform("fields", F.trim))
    bad = lines.where(F.col("line_no") == 1).select("source_path", missing.alias("missing")).where(F.size("missing") > 0)
    if (first := bad.orderBy("source_path").first()) is not None:
        raise ValueError(f"the header of {first['source_path']} lacks {', '.join(first['missing'])}")


def parse_csv_lines(lines: DataFrame, schema: StructType, key: str | None = None,
                    checks: list[tuple[str, Column]] = ()) -> DataFrame:
    """Type the data lines of header-led CSV files, aligning fields by each file's header.

    ``lines`` has source_path, line_no and fields.  Output: source_path,
    line_no, every schema column, and ``bad_reason`` (NULL for good lines):
    'header' (a repeated header), 'fields' (count differs from the header),
    'type:<col>' (a value that does not parse), 'key' (NULL ``key``), or the
    name of a failed extra check.  'NA' and empty fields are NULL.  Blank
    lines and the header lines themselves are dropped.
    """
    headers = lines.where(F.col("line_no") == 1).select("source_path", F.col("fields").alias("_header"), *[
        F.array_position(F.transform("fields", F.trim), f.name).cast("int").alias(f"_at_{f.name}") for f in schema.fields])
    blank = (F.size("fields") == 1) & (F.trim(F.col("fields")[0]) == "")
    data = lines.where((F.col("line_no") > 1) & ~blank).join(headers, "source_path")
    complete = F.size("fields") == F.size("_header")
    typed, failed = {}, []
    for f in schema.fields:
        at = F.col(f"_at_{f.name}")
        raw = F.when(complete & (at > 0), F.get("fields", at - 1))
        raw = F.when(~raw.isin("", "NA"), raw)
        typed[f.name] = raw.try_cast(f.dataType)
        failed.append(F.when(raw.isNotNull() & typed[f.name].isNull(), f"type:{f.name}"))
    reason = F.coalesce(F.when(F.col("fields") == F.col("_header"), "header"), F.when(~complete, "fields"), *failed)
    out = data.select("source_path", "line_no", *[c.alias(n) for n, c in typed.items()], reason.alias("_reason"))
    rules = [("key", F.col(key).isNull())] if key else []
    found = F.coalesce("_reason", *[F.when(cond, name) for name, cond in [*rules, *checks]])
    return out.withColumn("bad_reason", found).drop("_reason")
