import random

from stowage.sources.nested_text import PERSON_FIELDS, decode_fields, nested_field_values


def decode(spark, lines):
    return decode_fields(spark.createDataFrame([(x,) for x in lines], "value string"), PERSON_FIELDS)


def test_nested_examples(spark):
    rows = decode(
        spark,
        [
            "7,kim,52000,x$y$z,tax#40$fee#15,alton$north$11001",
            "8,lee,900,w,tax#35,brill$south$22002",
        ],
    ).orderBy("id").collect()
    assert rows[0]["sub"] == ["x", "y", "z"] and rows[1]["sub"] == ["w"]
    assert rows[0]["dud"] == {"tax": 40, "fee": 15}
    assert rows[0]["addr"]["city"] == "alton" and rows[1]["addr"]["pin"] == 22002
    fields = nested_field_values(decode(spark, ["7,kim,52000,x$y$z,plan#5$fee#15,alton$north$11001", "8,lee,900,w,tax#35,brill$south$22002"]))
    got = {r["id"]: r for r in fields.collect()}
    assert got[7]["sub_2"] == "z" and got[8]["sub_2"] is None
    assert got[7]["dud_plan"] == 5 and got[8]["dud_plan"] is None and got[7]["dud_epf"] is None
    assert got[8]["addr_city"] == "brill"


def test_nested_edge_cases(spark):
    # Made-up rows: NULL tokens, empty collections, a repeated key, a bad pin and short members.
    rows = decode(
        spark,
        [
            r"1,\N,\N,,,\N",
            r"2,x,12,a$$b,cert#1$cert#7$bad#q,c$\N$notanumber",
            "3,y,5",
        ],
    ).orderBy("id").collect()
    assert rows[0]["name"] is None and rows[0]["sal"] is None
    assert rows[0]["sub"] == [] and rows[0]["dud"] == {} and rows[0]["addr"] is None
    assert rows[1]["sub"] == ["a", "", "b"]
    assert rows[1]["dud"] == {"cert": 1, "bad": None}
    assert rows[1]["addr"]["city"] == "c" and rows[1]["addr"]["state"] is None and rows[1]["addr"]["pin"] is None
    assert rows[2]["sub"] == [] and rows[2]["dud"] == {}


def test_positional_fields_keep_blank_lines(spark, tmp_dir):
    from stowage.sources.delimited import read_positional

    with open(f"{tmp_dir}/lines.txt", "w") as f:
        f.write('a"b"c\n\nonly\n"lead"\n')
    rows = [tuple(r) for r in read_positional(spark, tmp_dir, '"', 3).collect()]
    assert sorted(rows, key=str) == sorted([("a", "b", "c"), ("", None, None), ("only", None, None), ("", "lead", "")], key=str)
