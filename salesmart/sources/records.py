"""Delimited export readers.

Two dialects exist: tab-separated files without a header, and records whose
fields are separated by ``+|`` and ended by ``&|``.  Both are read as text and
named by position; typing happens later, in the cleaning layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .lineage import SOURCE_FILE

# Field names of the person export, in file order.
PERSON_FIELDS = (
    "business_entity_id", "person_type", "name_style", "title", "first_name",
    "middle_name", "last_name", "suffix", "email_promotion",
    "additional_contact_info", "demographics", "row_guid", "modified_date",
)
# Field names of the store export, in file order.
STORE_FIELDS = (
    "store_id", "store_name", "sales_person_id", "demographics", "row_guid",
    "modified_date",
)

# Exports whose records have the long separator and an end marker; all others are tab-separated.
TERMINATED = {"person_lines": PERSON_FIELDS, "store_lines": STORE_FIELDS}

FIELD_SEPARATOR = "+|"
RECORD_END = "&|"


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def split_record(value: Column, names: Sequence[str], sep: str = FIELD_SEPARATOR,
                 end: str = RECORD_END) -> list[Column]:
    """Fields of one record: one trailing end marker dropped, split on ``sep``.

    Empty fields stay ``''``; fields missing from a short record are NULL and
    extra fields are ignored.
    """
    body = F.regexp_replace(value, _regex_literal(end) + r"\z", "")
    parts = F.split(body, _regex_literal(sep), -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def parse_records(lines: DataFrame, names: Sequence[str], value_col: str = "value",
                  keep: Sequence[str] = ("export_file",)) -> DataFrame:
    """Split a DataFrame of raw record lines into named text fields."""
    return lines.select(*[F.col(k) for k in keep], *split_record(F.col(value_col), names))


def read_person_records(person_lines: DataFrame) -> DataFrame:
    return parse_records(person_lines, PERSON_FIELDS)


def read_store_records(store_lines: DataFrame) -> DataFrame:
    return parse_records(store_lines, STORE_FIELDS)


# In tab-separated files these characters of a field are written as a backslash and a letter, and a
# backslash as two, so that a line is a record and a tab ends a field whatever a field holds.
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def escaped(field: Column) -> Column:
    """A field as it stands in a tab-separated file; NULL is an empty field."""
    text = F.replace(F.coalesce(field.cast("string"), F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for character, code in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescaped(field: Column) -> Column:
    """The text of a field: double backslashes part it, so the codes between them are plain."""
    def decoded(part: Column) -> Column:
        for character, code in ESCAPES:
            part = F.replace(part, F.lit(code), F.lit(character))
        return part

    return F.array_join(F.transform(F.split(field, r"\\\\", -1), decoded), "\\")


def write_delimited(df: DataFrame, path: str) -> None:
    """Write all columns to tab-separated UTF-8 files without a header, one record a line."""
    df.select(F.concat_ws("\t", *(escaped(F.col(f"`{name}`")) for name in df.columns))).write.text(path)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias(SOURCE_FILE), F.col("_metadata.file_block_start").alias("_start"))


def check_width(spark: SparkSession, path: str, expected: int, sep: str) -> None:
    """Fail when the first record of any file has the wrong width.

    Naming fields by position would silently pad or cut every row of such a file.  The first
    record is the first row of the file's first block, which a task reads in order.
    """
    record = F.struct(F.monotonically_increasing_id(), F.size(F.split("value", _regex_literal(sep), -1)).alias("width"))
    firsts = _lines(spark, path).where("_start = 0").withColumn("record", record).groupBy(SOURCE_FILE).agg(F.min("record").alias("first"))
    wrong = firsts.where(F.col("first.width") != expected).select(SOURCE_FILE, "first.width").first()
    if wrong:
        raise ValueError(f"{wrong[0]}: first record has {wrong[1]} fields, expected {expected}")


def read_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = "\t", check: bool = True) -> DataFrame:
    """Headerless delimited files as all-text columns named by position.

    Quotes and blanks are part of a field, and backslash codes are those of ``write_delimited``.  Empty
    fields are NULL, as are those that a short record lacks; what is beyond the names is left out.
    """
    if check:
        check_width(spark, path, len(names), sep)
    parts = F.split("value", _regex_literal(sep), -1)
    return _lines(spark, path).select(*(F.nullif(unescaped(F.get(parts, i)), F.lit("")).alias(name) for i, name in enumerate(names)), SOURCE_FILE)


def read_terminated(spark: SparkSession, path: str, names: Sequence[str],
                    sep: str = FIELD_SEPARATOR, end: str = RECORD_END) -> DataFrame:
    """Records with a multi-character separator and end marker, one per line."""
    return _lines(spark, path).select(*split_record(F.col("value"), names, sep, end), F.col(SOURCE_FILE))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A delimited file with a header and inferred types, for exploring an export.

    Inference reads the data an extra time; loading jobs pass a schema instead.
    """
    return spark.read.csv(path, header=True, inferSchema=True)
