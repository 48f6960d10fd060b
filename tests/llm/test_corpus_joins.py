import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import FORCE_LARGE_DATA_CONFIG
from tickloom.llm.bloom import apply_bloom_filter
from tickloom.llm.corpus import join_findings, join_texts
from tickloom.session import temporary_settings

TEXTS = [(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "c")]
FINDINGS = [(1, "x"), (4, "y"), (None, "z")]
UNMATCHED_ROWS = [(2, "b"), (3, None), (None, "c")]


@pytest.mark.parametrize(
    ("slots", "most_strangers"), [(2**21, 0), (1000, 200), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, slots, most_strangers
):
    flagged_df = apply_bloom_filter(
        spark.range(15_000), spark.range(5000), F.xxhash64("id"), slots
    )
    passes = flagged_df.orderBy("id").toArrow()["passes"].to_pylist()
    assert flagged_df.columns == ["id", "passes"] and len(passes) == 15_000
    assert all(passes[:5000]) and sum(passes[5000:]) <= most_strangers


def test_join_texts_returns_only_matching_keys(spark):
    texts_df = spark.createDataFrame(TEXTS, "key long, text string")
    findings_df = spark.createDataFrame(FINDINGS, "key long, finding string")
    assert_same_rows(join_texts(texts_df, findings_df, ["key"]), [(1, "a", "x")] * 2)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_join_findings_with_broadcast_and_shuffle_joins(spark, settings):
    docs = spark.createDataFrame(TEXTS, "key long, text string")
    findings_df = spark.createDataFrame(FINDINGS, "key long, finding string")
    expected = [(1, "a", "x")] * 2 + [(*row, None) for row in UNMATCHED_ROWS]
    with temporary_settings(spark, settings):
        assert_same_rows(join_findings(docs, findings_df, ["key"], "left"), expected)
        assert_same_rows(
            join_findings(docs, findings_df, ["key"], "left_anti"), UNMATCHED_ROWS
        )
        assert_same_rows(
            join_findings(docs, findings_df.limit(0), ["key"], "left_anti"), TEXTS
        )
