"""Builders for small test corpora. All texts and languages are synthetic."""

from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import to_dataframe

SYLLABLES = {
    "north": "sk jo rn vik hal dr øy st en".split(),
    "south": "la mi ño ra sol ca ue ti do".split(),
    "east": "жи ва ко ль ны ст ра по".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc key row node group label content words position start end size count spans kept data"
    " component_id n_words n_tokens score found host path payload record_id offset length cell"
    " passes _slot _set_bits"
).split()


def generate_text(rng: Random, n_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    rows = to_dataframe(spark, schema, rows).repartition(3)
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_edge_case_ids(values: Sequence) -> list[tuple]:
    """Assign ids, duplicate the first row, and give the last two a null id and a duplicate id."""
    rows = list(enumerate(values))
    return [*rows[:-2], rows[0], (None, values[-2]), (1, values[-1])]


def brute_force_component_ids(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list:
    """Return the minimum id in each row's connected component by comparing all pairs of rows."""
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in rows} - {None}, default=None) for rows in components
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
