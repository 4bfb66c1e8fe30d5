import pytest
from pyspark.sql import functions as F

from stowage.operators import cells

# Made-up cells: a rewritten cell, tied timestamps, qualifiers differing only in
# case, a missing cell, an undeclared family and a NULL value.
CELLS = [
    ("r1", "personal", "fname", 10, "Ann"),
    ("r1", "personal", "fname", 20, "Anne"),
    ("r1", "personal", "Lname", 10, "Lee"),
    ("r1", "personal", "lname", 30, "lower"),
    ("r1", "professional", "trainer_id", 5, "T1"),
    ("r2", "personal", "fname", 7, "Bo"),
    ("r2", "personal", "fname", 7, "Bob"),
    ("r2", "professional", "trainer_id", 9, None),
    ("r3", "misc", "x", 1, "ignored"),
    ("r4", "professional", "city", 3, "Oslo"),
]


def cell_df(spark):
    return spark.createDataFrame(CELLS, "row_key string, family string, qualifier string, ts long, value string")


def test_scan_latest_and_byte_order(spark):
    rows = cells.scan_cells(cell_df(spark)).collect()
    r1 = [(r["qualifier"], r["value"], r["ts"]) for r in rows if r["row_key"] == "r1" and r["family"] == "personal"]
    assert r1 == [("Lname", "Lee", 10), ("fname", "Anne", 20), ("lname", "lower", 30)]
    tied = [r for r in rows if r["row_key"] == "r2" and r["qualifier"] == "fname"]
    assert len(tied) == 1 and tied[0]["value"] in ("Bo", "Bob")
    assert [r["value"] for r in rows if r["row_key"] == "r2" and r["qualifier"] == "trainer_id"] == [None]


def test_cells_to_table(spark):
    mapping = cells.parse_mapping(":key, personal:fname, personal:Lname, professional:trainer_id", ["tid", "f_name", "l_name", "trainer_id"])
    got = {r["tid"]: r for r in cells.cells_to_table(cell_df(spark), mapping).collect()}
    assert set(got) == {"r1", "r2", "r4"}
    assert (got["r1"]["f_name"], got["r1"]["l_name"], got["r1"]["trainer_id"]) == ("Anne", "Lee", "T1")
    assert got["r2"]["l_name"] is None and got["r2"]["trainer_id"] is None
    assert got["r4"]["f_name"] is None


def test_put_checks_families(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    cells.create_store(spark, store, ["personal", "work"])
    df = spark.createDataFrame([(1, "a", None)], "id int, name string, loc string")
    written = cells.fields_to_cells(df, F.col("id"), [("name", "personal", "name"), ("loc", "work", "loc")], 99)
    cells.put_cells(spark, store, written)
    assert [tuple(r) for r in cells.read_cells(spark, store).collect()] == [("1", "personal", "name", 99, None, "a")]
    bad = cells.fields_to_cells(df, F.col("id"), [("name", "nope", "name")], 100)
    with pytest.raises(Exception):
        cells.put_cells(spark, store, bad)
    assert cells.read_cells(spark, store).count() == 1


def test_later_writes_win_and_folding_keeps_scans(spark, tmp_dir):
    store, schema = f"{tmp_dir}/store", "row_key string, family string, qualifier string, ts long, seq long, value string"
    cells.create_store(spark, store, ["f", "g"])
    versions = [("r", "f", "q", 1, 1, "z"), ("r", "f", "q", 1, 2, "a"), ("r", "f", "Q", 1, 1, "x"), ("r", "g", "q", 5, 9, None), ("r", "g", "q", 4, 10, "old")]
    for version in versions:
        cells.put_cells(spark, store, spark.createDataFrame([version], schema))
    before = cells.scan_cells(cells.read_cells(spark, store)).collect()
    assert [(r["family"], r["qualifier"], r["value"]) for r in before] == [("f", "Q", "x"), ("f", "q", "a"), ("g", "q", None)]
    for _ in range(2):
        cells.fold_cells(spark, store)
        assert cells.read_cells(spark, store).count() == 3
        assert cells.scan_cells(cells.read_cells(spark, store)).collect() == before
    cells.put_cells(spark, store, spark.createDataFrame([("r", "f", "q", 1, 3, "last")], schema))
    assert cells.scan_cells(cells.read_cells(spark, store)).collect()[1]["value"] == "last"
    with pytest.raises(Exception, match="undeclared"):
        cells.put_cells(spark, store, spark.createDataFrame([("r", "h", "q", 1, 1, "x")], schema))
