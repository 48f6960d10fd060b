"""URL filtering using a per-host tree of path templates, learned from partially labelled URLs.

1. Segments that look like identifiers become typed wildcards, so ``/en/81.html`` is normalized to
   the shape ``/en/{n}.html``. URLs are counted per host and shape, and only the counts are shuffled.
2. The tree is traversed from the root, one level at a time for all hosts. Two kinds of branch merge
   into ``*``: rare branches of a high-fanout node, and branches whose labels do not differ
   significantly from their siblings' in a chi-squared test. Their subtrees are combined before the
   next level is evaluated.
3. A template is blocked if the smoothed fraction of its labelled URLs that are unwanted is high.

No host or tree node is ever collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, alias_columns, record
from tickloom.llm.text import lower_ascii, text_or_empty
from tickloom.operators.joins import join_lookup, join_materialized_lookup
from tickloom.sources.storage import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

_WILDCARD = "*"
_PATH_END = ""
_HEX_ID_PATTERN = r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_PARENT_KEYS = ["host", "trunk"]


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for merging branches and blocking templates."""

    levels: int = (
        8  # Segments deeper than this are generalized only by path normalization.
    )
    min_fanout: int = (
        8  # Minimum branches a node needs before its rare branches are merged.
    )
    min_support: int = (
        5  # Branches with fewer URLs are rare: treated as values of a path variable.
    )
    max_chi_squared: float = (
        3.84  # A statistic below this is not significant at the 5% level.
    )
    prior: float = 0.5  # Purity of a template with no labels.
    prior_labels: float = 2.0  # Weight of the prior, as a pseudo-count of labels.
    min_purity: float = 0.8


def extract_host(url: ColumnOrName) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: ColumnOrName) -> Column:
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_unwanted: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity for each (page_id, url) row.

    The longest matching manual rule takes precedence, and block rules win ties. Unmatched URLs get
    their template's verdict. A URL's label is its rule's verdict, falling back to ``is_unwanted``,
    an expression over ``pages`` that is null for unlabelled rows.

    A null url, or one without ``://``, has an empty host and path. Paths are never truncated.
    Every row is classified and counted regardless of id, including duplicates. Other columns are
    ignored, and empty input produces empty output.
    """
    label = F.lit(is_unwanted).cast("boolean")
    urls = (
        pages.select(
            "page_id",
            *alias_columns(
                host=extract_host("url"), path=extract_path("url"), label=label
            ),
        )
        .withColumns(
            {"fit": _match_longest_rule(rules), "shape": _normalize_path(F.col("path"))}
        )
        .withColumn("label", F.coalesce(F.col("fit.verdict") == BLOCK, "label"))
    )
    templates = materialize_result(
        pages.sparkSession, lambda: _infer_templates(urls, settings)
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return join_materialized_lookup(
        urls, templates, ["host", "shape"], "page_id"
    ).select(
        "page_id",
        "host",
        "path",
        *alias_columns(
            rule="fit.rule", verdict=F.coalesce("fit.verdict", template_verdict)
        ),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = F.col("host"), F.col("path")
    result = F.when(F.lit(False), record(rule=F.lit(""), verdict=F.lit("")))
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = result.when(
            matches,
            record(rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)),
        )
    return result


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _infer_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer the template and its purity for each host and path shape."""
    counts = alias_columns(
        urls=F.count("*"), labelled=F.count("label"), unwanted=F.count_if("label")
    )
    segments = F.array_remove(F.split("shape", "/"), "").alias("segments")
    shapes = materialize(urls.groupBy("host", "shape").agg(*counts, segments))
    depth = shapes.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(depth, settings.levels)):
        shapes = materialize(_merge_branches(shapes, level, settings))

    shapes = shapes.withColumn(
        "template", F.concat(F.lit("/"), F.array_join("segments", "/"))
    )
    purity = (F.sum("unwanted") + settings.prior * settings.prior_labels) / (
        F.sum("labelled") + settings.prior_labels
    )
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return join_lookup(shapes, purities, ["host", "template"], "shape").select(
        "host", "shape", "template", "purity"
    )


def _merge_branches(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Replace the segment at ``level`` with a wildcard for branches that meet the merge criteria."""
    prefix = F.slice("segments", 1, level)
    keyed_shapes = shapes.withColumns(
        {
            "trunk": F.array_join(prefix, "/"),
            "branch": F.coalesce(F.get("segments", level), F.lit(_PATH_END)),
        }
    )
    branches = (
        keyed_shapes.filter(F.col("branch") != _PATH_END)
        .groupBy(*_PARENT_KEYS, "branch")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    parents = branches.groupBy(*_PARENT_KEYS).agg(
        *alias_columns(
            fanout=F.count("*"),
            all_labelled=F.sum("labelled"),
            all_unwanted=F.sum("unwanted"),
        )
    )
    is_variable = (F.col("fanout") >= settings.min_fanout) & (
        F.col("urls") < settings.min_support
    )
    branches_to_merge = (
        join_lookup(
            branches, parents.filter(F.col("fanout") > 1), _PARENT_KEYS, "branch"
        )
        .filter(is_variable | (_chi_squared() < settings.max_chi_squared))
        .select(*_PARENT_KEYS, "branch", F.lit(True).alias("merges"))
    )
    suffix = F.slice("segments", level + 2, F.size("segments"))
    merged = F.when(
        F.col("merges"), F.concat(prefix, F.array(F.lit(_WILDCARD)), suffix)
    )
    return (
        join_lookup(
            keyed_shapes, branches_to_merge, [*_PARENT_KEYS, "branch"], "shape", "left"
        )
        .withColumn("segments", merged.otherwise(F.col("segments")))
        .select(*shapes.columns)
    )


def _chi_squared() -> Column:
    """Return the chi-squared statistic of branch vs. sibling labels; null unless both have labels."""
    labelled = F.col("labelled").cast("double")
    unwanted = F.col("unwanted").cast("double")
    total = F.col("all_labelled").cast("double")
    total_unwanted = F.col("all_unwanted").cast("double")
    statistic = F.try_divide(
        total * (unwanted * total - total_unwanted * labelled) ** 2,
        labelled * (total - labelled) * total_unwanted * (total - total_unwanted),
    )
    return F.when((labelled > 0) & (labelled < total), F.zeroifnull(statistic))
