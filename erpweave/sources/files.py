"""Reading extract files in CSV, JSON, Parquet, ORC and Avro.

Text extracts are read by header with every column as text: no schema inference pass, and
values such as material numbers with leading zeros survive unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("csv", "json", "parquet", "orc", "avro")

# Fully qualified Avro source, used when the short name is not registered.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV reading defaults for extracts: header names bind columns, all values are text, quotes
# inside quoted fields are doubled, and spaces around values are kept.
CSV_DEFAULTS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _check(path: str | Sequence[str], file_format: str, options: object) -> tuple[list[str], str, dict]:
    paths = [path] if isinstance(path, str) else list(path)
    if not paths or any(not isinstance(p, str) or not p.strip() for p in paths):
        raise ValueError("a non-blank path is required")
    fmt = (file_format or "").strip().lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {file_format!r}; expected one of {', '.join(FORMATS)}")
    if options is None:
        opts: dict = {}
    elif isinstance(options, Mapping):
        opts = {str(k): v for k, v in options.items()}
    else:
        raise ValueError("options must be key-value pairs")
    return paths, fmt, opts


def _load(spark: SparkSession, fmt: str, paths: list[str], opts: dict) -> DataFrame:
    reader = spark.read.options(**opts)
    try:
        if fmt == "avro":
            try:
                return reader.format("avro").load(paths)
            except AnalysisException as e:
                if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                    raise
                return reader.format(AVRO_CLASS).load(paths)
        return reader.format(fmt).load(paths)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(str(e)) from e
        raise


def read_file(
    spark: SparkSession,
    path: str | Sequence[str],
    file_format: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read one extract in ``file_format`` (case-insensitive: csv, json, parquet, orc, avro).

    ``options`` go straight to the reader; for CSV they are laid over the text-extract
    defaults (header, no inference, doubled-quote escaping, spaces kept). Raises ``ValueError``
    for a blank path, an unknown format or options that are not key-value pairs, and
    ``FileNotFoundError`` when the path does not exist.
    """
    paths, fmt, opts = _check(path, file_format, options)
    if fmt == "csv":
        opts = {**CSV_DEFAULTS, **opts}
    return _load(spark, fmt, paths, opts)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bind ``columns`` by name (ignoring case, as Spark resolves names), in the given order;
    a column the file lacks comes back as null text."""
    names = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(f"`{names[c.lower()]}`").alias(c) if c.lower() in names else F.lit(None).cast("string").alias(c) for c in columns]
    )


def array_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """The records of indented JSON arrays, as maps of text in the column ``record``.

    Spark reads a multi-line file in one task. A line break can't stand inside a JSON string, so where
    each record begins on a line of its own, with the same indent, the file is cut there and read by many
    tasks. Every piece must then be whole records; if one isn't, or the layout is another, the result is None.
    """
    # a file without line breaks is one very long line, which is skipped instead of held in memory
    short = {"mapreduce.input.linerecordreader.line.maxlength": 1 << 20}
    head = [r.value for r in _load(spark, "text", list(paths), short).take(2)]
    if len(head) < 2 or head[0].strip() != "[" or not head[1].lstrip().startswith("{"):
        return None
    indent = head[1][: head[1].index("{")]
    pieces = _load(spark, "text", list(paths), {"lineSep": f"\n{indent}{{"}).where(~F.col("value").rlike(r"^\s*\[\s*$"))
    inside = F.concat(F.lit("[{"), F.regexp_replace("value", r"\s*[,\]]\s*$", ""), F.lit("]"))
    records = pieces.select(F.from_json(inside, "array<map<string,string>>").alias("records"))
    if records.where(F.col("records").isNull()).count():
        return None
    return records.select(F.explode("records").alias("record"))


def read_text_extract(
    spark: SparkSession,
    path: str | Sequence[str],
    file_format: str = "csv",
    columns: Sequence[str] | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read an extract with every column as text, bound by name to ``columns`` when given.

    JSON values are read as text too (``primitivesAsString``), whether the file holds one
    record per line or, with ``multiLine``, one array of records. An indented array is read by many
    tasks when ``columns`` are given and no further options.
    """
    paths, fmt, opts = _check(path, file_format, options)
    if fmt == "json":
        if columns is not None and {k.lower(): str(v).lower() for k, v in opts.items()} == {"multiline": "true"}:
            records = array_records(spark, paths)
            if records is not None:
                named = records.select(F.transform_keys("record", lambda key, _: F.lower(key)).alias("record"))
                return named.select(*[F.try_element_at("record", F.lit(c.lower())).alias(c) for c in columns])
        opts.setdefault("primitivesAsString", "true")
    df = read_file(spark, path, file_format, opts)
    return select_columns(df, columns) if columns is not None else df
