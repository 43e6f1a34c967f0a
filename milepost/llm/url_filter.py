"""URL filtering with a prefix tree of path templates, using only built-in functions.

Numbers and ids in each path are replaced with placeholders, which reduces the URLs to far fewer normalized paths
(shapes). A tree is then built per host, one path segment at a time. A branch whose labels differ significantly from
those of its siblings stays separate, and all others are merged into `*`. A template is blocked if its smoothed
bad-label rate is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import lower_ascii
from milepost.operators.joins import skew_join
from milepost.sources.scratch import materialize, temporary_table

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[0-9-]*+[a-f])(?=[a-f-]*+[0-9])[0-9a-f-]{12,}+(?![a-z])"
)


@dataclass(frozen=True)
class UrlRule:
    """A static allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the path template tree.

    A branch stays separate if it has at least `min_labels` labels and its bad-label rate is at least `min_z` standard
    errors from that of its siblings. A template's purity is its bad-label rate after adding `smoothing` pseudo-counts
    at the rate of the surrounding tree. All path segments are used unless `max_depth` is set, in which case deeper
    segments share their parent's template.
    """

    min_labels: int = 5
    min_z: float = 3.0
    smoothing: float = 5.0
    reject_purity: float = 0.6
    max_depth: int | None = None


def filter_urls(
    pages_df: DataFrame,
    labelled_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of `pages_df` (`page_id`, `url`) using a tree fitted on `labelled_df` (`url`, `bad`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` (allow or block), `template` and `purity`. The longest match
    in `rules` overrides the tree, and block rules take precedence on ties.

    A null URL, or one without `://`, has an empty host and path. Null labels are ignored, while duplicate and
    conflicting labels are all counted. A host without labels falls back to the global bad-label rate, which is 0 if
    there are no labels. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    urls_df = _with_url_parts(pages_df.select("page_id", "url"))
    training_df = _with_url_parts(labelled_df.select("url", "bad")).select(
        "host", "shape", "bad"
    )
    unlabelled_df = urls_df.select("host", "shape", F.lit(None).cast("boolean"))
    templates_df = _templates(training_df.union(unlabelled_df), settings)

    decision = _decision_struct(None, F.col("purity") < settings.reject_purity)
    for rule in sorted(rules, key=lambda rule: (len(str(rule)), not rule.allow)):
        matches_rule = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        decision = F.when(
            matches_rule, _decision_struct(str(rule), F.lit(rule.allow))
        ).otherwise(decision)
    classified_df = skew_join(urls_df, templates_df, ["host", "shape"]).withColumn(
        "decision", decision
    )
    return classified_df.select(
        "page_id", "host", "path", "decision.*", "template", "purity"
    )


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _with_url_parts(df: DataFrame) -> DataFrame:
    host = lower_ascii(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return df.withColumns({"host": host, "path": url_path(F.col("url"))}).withColumn(
        "shape", shape
    )


def _decision_struct(rule: str | None, allow: Column) -> Column:
    verdict = F.when(allow, "allow").otherwise("block")
    return F.struct(F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))


def _templates(urls_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build the tree and return the `template` and its `purity` for each `host` and `shape`."""
    label_counts_df = urls_df.groupBy("host", "shape").agg(
        F.count("bad").alias("labels"), F.count_if("bad").alias("bad")
    )
    segments = F.transform(
        F.array_remove(F.split("shape", "/"), ""),
        lambda segment: F.concat(F.lit("/"), segment),
    )
    if settings.max_depth is not None:
        segments = F.slice(segments, 1, settings.max_depth)
    shapes_df = materialize(
        label_counts_df.withColumn("steps", F.array_append(segments, "")), "shapes"
    )
    n_labels, n_bad = shapes_df.agg(F.sum("labels"), F.sum("bad")).fillna(0).first()

    root = _node_struct(F.lit(""), F.lit(n_bad / (n_labels + settings.smoothing)))
    pending_df = skew_join(shapes_df, shapes_df.groupBy("host").agg(root), ["host"])
    leaf_dfs = []
    while not leaf_dfs or not pending_df.isEmpty():
        with temporary_table(
            _skip_common_prefix(pending_df, settings), "forks"
        ) as branch_points_df:
            next_level_df = materialize(
                _descend_to_children(branch_points_df, settings), "shapes"
            )
        leaf_dfs.append(next_level_df.filter(F.size("steps") == 0))
        pending_df = next_level_df.filter(F.size("steps") > 0)
    assigned_df = reduce(DataFrame.union, leaf_dfs)

    node = F.col("node")
    template = F.when(node["template"] == "", "/").otherwise(node["template"])
    purity = _smoothed_bad_rate(node["bad"], node["labels"], node["prior"], settings)
    return assigned_df.select(
        "host", "shape", template.alias("template"), purity.alias("purity")
    )


def _skip_common_prefix(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each `node` past the `steps` where its shapes do not split, so only branch points need an iteration."""
    keys = ["host", "parent"]
    pending_df = shapes_df.withColumnRenamed("node", "parent")
    steps_df = pending_df.select(
        *keys, "labels", "bad", F.posexplode("steps").alias("level", "step")
    )
    branches_df = steps_df.groupBy(*keys, "level", "step").agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
    levels_df = branches_df.groupBy(*keys, "level").agg(
        _branch_name().alias("name"),
        F.max(_is_separate_branch(settings)).alias("forks"),
    )
    branch_points_df = levels_df.groupBy(*keys).agg(
        F.min(F.when(F.col("forks"), F.col("level"))).alias("fork"),
        F.sort_array(F.collect_list(F.struct("level", "name")))["name"].alias("names"),
    )
    common_prefix = F.array_join(F.slice("names", 1, F.col("fork")), "")
    node = F.col("parent").withField(
        "template", F.concat("parent.template", common_prefix)
    )
    advanced_df = skew_join(
        pending_df, branch_points_df.select(*keys, "fork", node.alias("node")), keys
    )
    return advanced_df.withColumn(
        "steps", F.slice("steps", F.col("fork") + 1, F.size("steps"))
    ).select(*shapes_df.columns)


def _descend_to_children(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each shape from its `node` to the child for its next segment. Paths that end here get a separate child."""
    keys = ["host", "parent", "step"]
    step = F.get("steps", 0)
    remaining_steps = F.slice("steps", 2, F.size("steps"))
    next_step_df = shapes_df.withColumnRenamed("node", "parent").withColumns(
        {"step": step, "steps": remaining_steps}
    )
    branches_df = next_step_df.groupBy(*keys).agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
    branches_df = branches_df.withColumn(
        "child", F.when(_is_separate_branch(settings), F.col("step")).otherwise("*")
    )

    parent = F.col("parent")
    # Exclude the child's own labels from its prior, so a long chain of single-child nodes does not double-count them.
    prior = _smoothed_bad_rate(
        parent["bad"] - F.sum("bad"),
        parent["labels"] - F.sum("labels"),
        parent["prior"],
        settings,
    )
    children_df = branches_df.groupBy("host", "parent", "child").agg(
        _node_struct(F.concat(parent["template"], _branch_name()), prior)
    )
    edges_df = skew_join(branches_df, children_df, ["host", "parent", "child"]).select(
        *keys, "node"
    )
    return skew_join(next_step_df, edges_df, keys).select(*shapes_df.columns)


def _node_struct(template: Column, prior: Column) -> Column:
    counts = (F.sum(name).alias(name) for name in ("labels", "bad"))
    return F.struct(template.alias("template"), *counts, prior.alias("prior")).alias(
        "node"
    )


def _branch_name() -> Column:
    return F.when(F.count("*") == 1, F.min("step")).otherwise("/*")


def _is_separate_branch(settings: TreeSettings) -> Column:
    return (F.col("step") == "") | _differs_from_siblings(settings)


def _differs_from_siblings(settings: TreeSettings) -> Column:
    """Run a two-proportion z-test of a branch against its pooled siblings."""
    parent = F.col("parent")
    n_labels = F.col("labels")
    n_bad = F.col("bad")
    pooled_rate = F.try_divide(parent["bad"], parent["labels"])
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_labels
        * F.try_divide(parent["labels"] - n_labels, parent["labels"])
    )
    is_significant = (variance > 0) & (
        (n_bad - pooled_rate * n_labels) ** 2 >= settings.min_z**2 * variance
    )
    return (n_labels >= settings.min_labels) & is_significant


def _smoothed_bad_rate(
    n_bad: Column, n_labels: Column, prior: Column, settings: TreeSettings
) -> Column:
    return (n_bad + settings.smoothing * prior) / (n_labels + settings.smoothing)
