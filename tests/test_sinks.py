import glob
import os

import pytest

from stowage.operators import folders
from stowage.operators.sinks import NULL_STRING_TOKEN, append_text_files, write_delimited


def test_null_tokens_and_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(1, None, "a b "), (None, 5, None), (3, 4, "")], "a long, b int, c string")
    write_delimited(df, f"{tmp_dir}/out", "~", null_string=NULL_STRING_TOKEN, null_other="")
    lines = sorted(r["value"] for r in spark.read.text(f"{tmp_dir}/out").collect())
    assert lines == ["1~~a b ", "3~4~", "~5~\\N"]


def test_delimiter_in_value_fails(spark, tmp_dir):
    # Made-up values that hold the delimiter or a line break.
    df = spark.createDataFrame([("x~y",)], "c string")
    with pytest.raises(Exception):
        write_delimited(df, f"{tmp_dir}/bad", "~")
    df = spark.createDataFrame([("line\nbreak",)], "c string")
    with pytest.raises(Exception):
        write_delimited(df, f"{tmp_dir}/bad2", "~")


def test_failed_rewrite_keeps_the_earlier_output(spark, tmp_dir):
    out = f"{tmp_dir}/report"
    lines = lambda: sorted(r["value"] for r in spark.read.text(out).collect())
    for i in range(3):
        write_delimited(spark.createDataFrame([(f"a{i}",), (f"b{i}",)], "c string"), out, "~")
        with pytest.raises(Exception, match="holds the delimiter"):
            write_delimited(spark.createDataFrame([("fine",), ("x~y",)], "c string"), out, "~")
        assert lines() == [f"a{i}", f"b{i}"]
    write_delimited(spark.read.text(out), out, "~")  # also from its own lines
    assert lines() == ["a2", "b2"] and sorted(os.listdir(tmp_dir)) == ["_report_spare", "report"]


@pytest.mark.parametrize("stopped_after", [1, 2])
def test_interrupted_switch_is_put_right(spark, tmp_dir, stopped_after):
    def write(text):
        return lambda folder: spark.createDataFrame([(text,)], "value string").write.mode("overwrite").text(folder)

    folder = f"{tmp_dir}/f"
    folders.replace_folder(spark, folder, write("old"))
    write("new")(f"{tmp_dir}/_f_spare")
    os.rename(folder, f"{tmp_dir}/_f_former")
    if stopped_after == 2:
        os.rename(f"{tmp_dir}/_f_spare", folder)

    def fail(_):
        assert spark.read.text(folder).collect()[0][0] == "new"
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        folders.replace_folder(spark, folder, fail)
    folders.replace_folder(spark, folder, write("newest"))
    assert spark.read.text(folder).collect()[0][0] == "newest" and sorted(os.listdir(tmp_dir)) == ["_f_spare", "f"]


def test_append_exact_file_count(spark, tmp_dir):
    target = f"{tmp_dir}/t"
    spark.createDataFrame([("a",), ("b",)], "v string").write.text(target)
    before = set(glob.glob(f"{target}/part-*"))
    append_text_files(spark.createDataFrame([(str(i),) for i in range(50)], "v string"), "v", target, files=3)
    after = set(glob.glob(f"{target}/part-*"))
    assert before <= after and len(after - before) == 3
    assert spark.read.text(target).count() == 52


from hypothesis import given, settings
from hypothesis import strategies as st

from stowage.sources.delimited import read_delimited_lines

_TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="~\n\r", blacklist_categories=("Cs",)), max_size=8))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**40), 2**40)), _TEXT, _TEXT), min_size=1, max_size=12))
def test_write_then_read_is_identity(spark, rows):
    import tempfile

    path = tempfile.mkdtemp(prefix="roundtrip-", dir="/tmp") + "/out"
    rows = [r for r in rows if r[1] != NULL_STRING_TOKEN and r[2] != NULL_STRING_TOKEN]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    write_delimited(df, path, "~", null_string=NULL_STRING_TOKEN)
    back = read_delimited_lines(spark, path, df.schema, "~", null_string=NULL_STRING_TOKEN)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)
