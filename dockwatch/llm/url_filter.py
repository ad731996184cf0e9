"""Allow or block URLs using explicit rules, falling back to a model of similar paths.

Each host gets a tree of path templates, fitted on labelled URLs one level at a time:

- Numbers and long hexadecimal ids in a segment are normalised to `{n}` and `{id}`.
- A branch keeps its name only if it has enough examples and its bad rate differs significantly
  from its parent's. All other branches are merged, with their subtrees, into a `*` wildcard.
- A template's purity is its fraction of bad examples, smoothed towards its parent's purity.

The tree is stored as DataFrames and fitted on counts aggregated by host and normalised path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    when,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.llm.expressions import ascii_lower, or_empty
from dockwatch.llm.frames import columns_except
from dockwatch.llm.quality_rules import MAX_REPEAT_PERCENT, with_base_counts
from dockwatch.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>"


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeOptions:
    """Hyperparameters for fitting a template tree.

    `max_depth` is the number of levels; the last treats the rest of a longer path as one segment.
    A branch stays separate if it has at least `min_examples` examples and its bad rate differs from
    its parent's by at least `min_gap` and at least `min_sigmas` standard errors. `smoothing` is the
    weight of the parent prior, as a pseudo-count.
    """

    max_depth: int = 6
    min_examples: int = 5
    min_gap: float = 0.1
    min_sigmas: float = 3.0
    smoothing: float = 4.0


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree, with one DataFrame of nodes per depth.

    Nodes have `host`, `template`, `examples`, `bad` and `purity`. The root template is ''.
    """

    levels: Sequence[DataFrame]
    options: TreeOptions

    def nodes(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.levels)

    def locate(self, paths: DataFrame) -> DataFrame:
        """Return the deepest matching `template` and its `purity` for each `host` and `shape`."""
        traversal = paths.withColumns({"template": lit(""), "trail": array(lit(""))})
        for depth, level in enumerate(self.levels[1:]):
            traversal = _descend(
                traversal, level, _path_segment_at(depth, self.options)
            )
            traversal = traversal.withColumn(
                "trail", array_append("trail", col("template"))
            )
        visited_nodes = traversal.select(
            "host", "shape", explode("trail").alias("template")
        )
        return (
            lookup_join(visited_nodes, self.nodes(), ["host", "template"], "inner")
            .groupBy("host", "shape")
            .agg(F.max(struct("template", "purity")).alias("deepest"))
            .select("host", "shape", "deepest.*")
        )


def label_by_content(pages: DataFrame) -> DataFrame:
    """Return `url` and a heuristic `bad` label per page, for use when no manual labels exist.

    A page is bad if the text of its `html` is mostly repetition or has more than one symbol per ten
    words. A page without text gets a null label.
    """
    visible_text = regexp_replace(
        regexp_replace("html", MARKUP_PATTERN, " "), r"&#?\w+;", " "
    )
    stats = with_base_counts(pages.select("url", visible_text.alias("text")))
    n_words = nullif("n_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats.select(
        "url", (is_repetitive | (10 * col("n_symbols") > n_words)).alias("bad")
    )


def fit_template_tree(
    labelled: DataFrame, options: TreeOptions = TreeOptions()
) -> TemplateTree:
    """Fit a tree on `url` and boolean `bad`, ignoring rows without a host or a label.

    Rows are not deduplicated. The tree is empty if there are no usable rows.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("examples", "bad")]
    paths = checkpoint(
        labelled.select(*_parse_url(col("url")), "bad")
        .groupBy("host", "shape")
        .agg(count("bad").alias("examples"), count_if("bad").alias("bad"))
        .filter((col("host") != "") & (col("examples") > 0))
        .withColumn("template", lit(""))
    )
    n_total, n_bad, n_levels = paths.agg(
        *count_aggs, F.max(size(_path_segments(options)))
    ).first()
    global_rate = lit(n_bad / n_total if n_total else 0.0)
    roots = paths.groupBy("host", "template").agg(*count_aggs)
    levels = [
        checkpoint(roots.withColumn("purity", _smoothed_bad_rate(global_rate, options)))
    ]

    for segment in (_path_segment_at(depth, options) for depth in range(n_levels or 0)):
        paths = paths.filter(segment.isNotNull())
        parents = levels[-1].select(
            "host",
            "template",
            "purity",
            (col("bad") / col("examples")).alias("parent_share"),
        )
        branches = paths.groupBy("host", "template", segment.alias("segment")).agg(
            *count_aggs
        )
        child_name = when(_is_significant_branch(options), col("segment")).otherwise(
            "*"
        )
        level = checkpoint(
            lookup_join(branches, parents, ["host", "template"], "inner")
            .groupBy("host", _child_template(child_name).alias("template"), "purity")
            .agg(*count_aggs)
            .withColumn("purity", _smoothed_bad_rate(col("purity"), options))
        )
        levels.append(level)
        paths = checkpoint(_descend(paths, level, segment))
    return TemplateTree(levels, options)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    min_purity: float = 0.7,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `purity` and `verdict` for each row's `url`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    URL is blocked when its template's purity is at least `min_purity`. A host unseen in training
    has no template and is allowed. A null URL or one without `://` has an empty host and path and
    is allowed. All rows and columns are preserved, except columns that the outputs overwrite.
    """
    input_cols = columns_except(
        pages, "host", "path", "rule", "template", "purity", "verdict"
    )
    urls = pages.select(struct(*input_cols).alias("page"), *_parse_url(col("url")))
    matched_templates = tree.locate(urls.select("host", "shape").distinct())
    rule = _longest_matching_rule(rules)
    model_verdict = when(col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    return lookup_join(urls, matched_templates, ["host", "shape"]).select(
        *["page.*", "host", "path"],
        rule["name"].alias("rule"),
        *["template", "purity"],
        coalesce(rule["verdict"], model_verdict).alias("verdict"),
    )


def _parse_url(url: Column) -> list[Column]:
    host, path = (
        regexp_extract(or_empty(url), HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    shape = regexp_replace(
        regexp_replace(path, HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return [ascii_lower(host).alias("host"), path.alias("path"), shape.alias("shape")]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = col("host")
    path = col("path")
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(matches, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _path_segments(options: TreeOptions) -> Column:
    return split(substr("shape", lit(2)), "/", options.max_depth)


def _path_segment_at(depth: int, options: TreeOptions) -> Column:
    return get(_path_segments(options), depth)


def _child_template(child_name: Column) -> Column:
    return concat("template", lit("/"), child_name)


def _descend(paths: DataFrame, level: DataFrame, segment: Column) -> DataFrame:
    """Advance `template` to the child matching `segment`, or to `*`; null if the path has ended."""
    children = level.select(
        "host", col("template").alias("child"), lit(True).alias("named")
    )
    joined = lookup_join(
        paths.withColumn("child", _child_template(segment)), children, ["host", "child"]
    )
    child_name = when(col("named"), segment).when(segment.isNotNull(), "*")
    return joined.withColumn("template", _child_template(child_name)).drop(
        "child", "named"
    )


def _is_significant_branch(options: TreeOptions) -> Column:
    n_examples = col("examples")
    parent_rate = col("parent_share")
    gap = F.abs(col("bad") / n_examples - parent_rate)
    error_margin = options.min_sigmas * sqrt(
        parent_rate * (1 - parent_rate) / n_examples
    )
    return (
        (n_examples >= options.min_examples)
        & (gap >= options.min_gap)
        & (gap >= error_margin)
    )


def _smoothed_bad_rate(prior: Column, options: TreeOptions) -> Column:
    return (col("bad") + options.smoothing * prior) / (
        col("examples") + options.smoothing
    )
