from hypothesis import given, settings
from hypothesis import strategies as st

from stowage.functions.hashing import integer_key_hash, key_hash
from stowage.operators.relational import bucket_sample


def python_hash(text):
    if text is None:
        return 0
    h = 0
    for b in text.encode("utf-8"):
        signed = b - 256 if b > 127 else b
        h = (31 * h + signed) % 2**32
    return h & 0x7FFFFFFF


def test_key_hash_matches_definition(spark):
    keys = ["ORD", "", None, "ÅB", "zürich", "x" * 300, "日本", "Ab\ttab"]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", key_hash("k").alias("h")).collect()
    assert {r["k"]: r["h"] for r in rows} == {k: python_hash(k) for k in keys}


def test_integer_hash_is_identity(spark):
    rows = spark.createDataFrame([(7,), (None,), (2**31 + 5,)], "k long").select(integer_key_hash("k").alias("h"))
    assert [r["h"] for r in rows.collect()] == [7, 0, 5]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=1, max_size=30), st.integers(min_value=1, max_value=6))
def test_samples_partition_the_table(spark, keys, y):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, k string")
    seen = []
    for x in range(1, y + 1):
        part = bucket_sample(df, "k", x, y).collect()
        seen += [r["id"] for r in part]
        assert all(python_hash(r["k"]) % y == x - 1 for r in part)
    assert sorted(seen) == list(range(len(keys)))


def test_samples_keep_null_keys(spark):
    rows = [(i, k) for i, k in enumerate(["ORD", "ATL", None, "", "ÅB", "ORD", None, "JFK"] * 3)]
    df = spark.createDataFrame(rows, "id int, k string")
    for x in range(1, 4):
        brute = sorted(i for i, k in rows if python_hash(k) % 3 == x - 1)
        assert sorted(r["id"] for r in bucket_sample(df, "k", x, 3).collect()) == brute
