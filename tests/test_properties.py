"""Property checks: round trips, gap-free numbering and independence from partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from loam.functions import text as tx
from loam.operators.ordering import number_rows

# made-up text drawn from letters, digits, hyphens, spaces, tabs, ideographic spaces and Han characters
TEXT = st.text(alphabet=st.sampled_from(list("ab-1 \t　我你。x") + ["\U00020000"]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_target_tokens_concatenate_back(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", tx.tokenize_keep_delimiters("t").alias("tok")).collect():
        assert "".join(r.tok) == r.t


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_numbering_is_gap_free_and_partition_independent(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    a = {r.k: r.position for r in number_rows(df, ["k"], ranges=3).collect()}
    b = {r.k: r.position for r in number_rows(df.repartition(parts), ["k"], ranges=parts).collect()}
    assert a == b == {k: i + 1 for i, k in enumerate(sorted(keys))}
