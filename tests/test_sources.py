
import pytest
from pyspark.sql import functions as F

from salesmart.operators.shaping import conform, enforce_schema, filter_rows, flatten_hierarchy
from salesmart.plans.warehouse import land_text_files
from salesmart.sources.records import STORE_FIELDS, read_delimited, read_terminated, write_delimited


def test_read_delimited_names_by_position_and_checks_width(spark, tmp_path):
    path = tmp_path / "Territory.csv"
    path.write_text("1\tNorth\tUS\n2\t\tGB\n")
    df = read_delimited(spark, str(path), ["id", "name", "code"])
    rows = [(r["id"], r["name"], r["code"]) for r in df.orderBy("id").collect()]
    assert rows == [("1", "North", "US"), ("2", None, "GB")]
    assert df.where(F.col("_source_file").endswith("Territory.csv")).count() == 2
    with pytest.raises(ValueError):
        read_delimited(spark, str(path), ["id", "name"])


def test_read_terminated(spark, tmp_path):
    path = tmp_path / "Store.csv"
    path.write_text("7+|Shop+|275&|\n8+|&|\n9+|Cut\n")
    rows = read_terminated(spark, str(path), ["id", "name", "sp"]).orderBy("id").collect()
    assert [(r["id"], r["name"], r["sp"]) for r in rows] == [("7", "Shop", "275"), ("8", "", None), ("9", "Cut", None)]


def test_shaping_operators(spark):
    df = spark.createDataFrame([("1", "x", "05"), ("2", "y", None), ("z", "w", "7")], "a string, b string, s string")
    typed = conform(df, [("a", "int", "id"), ("b", "string", "label")])
    assert [tuple(r) for r in typed.collect()] == [(1, "x"), (2, "y"), (None, "w")]
    assert filter_rows(typed, "id IS NOT NULL").count() == 2
    shaped = enforce_schema(typed, "label string, id bigint")
    assert shaped.columns == ["label", "id"] and shaped.schema["id"].dataType.simpleString() == "bigint"
    parents = spark.createDataFrame([("5", "five"), ("7", "seven")], "pid string, pname string")
    flat = flatten_hierarchy(df, [(parents, "s", "pid")])
    assert {(r["a"], r["pname"]) for r in flat.collect()} == {("1", "five"), ("2", None), ("z", "seven")}


AWKWARD = ["plain", " blanks  ", "a\ttab", 'half "quoted', '"', "back\\slash", "\\", "\\t", "\\\\n", "two\nlines", "\r\n", "é€😀\x0b", "\\\t\\", None]


def test_every_field_comes_back(spark, tmp_path):
    rows = [(i, a, AWKWARD[(i * 5) % len(AWKWARD)]) for i, a in enumerate(AWKWARD)]
    write_delimited(spark.createDataFrame(rows, "id long, a string, b string").repartition(3), str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"), ["id", "a", "b"]).collect()
    assert sorted((int(r.id), r.a, r.b) for r in back) == rows


def test_files_land_once_and_narrow_ones_not_at_all(spark, tmp_path):
    exports, raw = tmp_path / "exports", str(tmp_path / "warehouse")
    for name in ("territory", "store_lines"):
        (exports / name).mkdir(parents=True)
    (exports / "territory" / "a.csv").write_text("1\tNorth\n2\t\n")
    (exports / "store_lines" / "a.csv").write_text("7+|Shop é+|275+|+|+|2025&|\n8+|Cut\n")
    columns = {"territory": ["id", "name"], "store_lines": STORE_FIELDS}
    land = lambda: {tuple(r) for r in land_text_files(spark, str(exports), columns, raw).collect()}
    first = land()
    assert {("territory", "id", 2, 2, 2), ("territory", "name", 2, 1, 5), ("store_lines", "store_name", 2, 2, 9), ("store_lines", "row_guid", 2, 0, 0)} < first
    assert len(first) == 8 and land() == first
    (exports / "territory" / "b.csv").write_text("3\tSouth\n")
    assert ("territory", "name", 3, 2, 10) in land()
    (exports / "territory" / "c.csv").write_text("4\n5\tWest\n")
    with pytest.raises(ValueError, match="c.csv: first record has 1 fields, expected 2"):
        land()
    landed = spark.read.parquet(raw + "/raw/territory")
    assert landed.count() == 3 and landed.where("_ingested_at IS NULL OR _source_file IS NULL").count() == 0
