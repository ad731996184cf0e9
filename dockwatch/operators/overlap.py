"""Find pairs of members that share several groups, without self-joining very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.operators.joins import lookup_join

# Groups up to this size generate so few candidate pairs that they are never worth pruning.
SMALL_GROUP_THRESHOLD = 64

# Enumerating combinations is cheap enough for members with up to this many large groups.
FEW_GROUPS_THRESHOLD = 10

MEMBERS_PER_BLOCK = 1000


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
    block_size: int = MEMBERS_PER_BLOCK,
    few_groups_threshold: int = FEW_GROUPS_THRESHOLD,
) -> DataFrame:
    """Return all pairs of members that share at least `min_shared` groups, with exact counts.

    `memberships` must hold distinct, non-null (`member`, `group`) rows and is scanned several
    times. The result has `member_a` < `member_b`, their group counts `groups_a` and `groups_b`,
    and the overlap count `shared`.

    Small groups generate candidate pairs directly. Large groups avoid a full self-join without
    missing any pairs:

    - Members with few large groups are joined on every combination of `min_shared` of them, so
      every resulting candidate qualifies.
    - Members with many use a prefix filter (Chaudhuri, Ganti and Kaushik, "A primitive operator
      for similarity joins in data cleaning", 2006). Each member's `min_shared - 1` largest groups
      form a suffix that is pruned, and a qualifying pair must still share a group in both
      prefixes. The suffix groups are then checked for the candidates that could still qualify.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    sized_memberships = lookup_join(
        memberships, group_sizes.filter(col("size") > 1), ["group"], "inner"
    )
    large_memberships = lookup_join(
        memberships,
        group_sizes.filter(col("size") > small_group_threshold),
        ["group"],
        "inner",
    )
    members = checkpoint(
        memberships.groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(col("groups") >= min_shared)
        .join(
            _largest_groups(large_memberships, min_shared - 1, few_groups_threshold),
            "member",
            "left",
        )
        .fillna(False, ["has_many"])
    )
    prefix_memberships = (
        lookup_join(sized_memberships, members, ["member"], "inner")
        .filter(isnull("cut") | (struct("size", "group") < col("cut")))
        .select(
            *["member", "group", "size"],
            zeroifnull(array_size("largest")).alias("spare"),
            ((col("size") <= small_group_threshold) | col("has_many")).alias(
                "proposes"
            ),
        )
    )
    combinations = _group_combinations(members.filter(~col("has_many")), min_shared)
    candidates = (
        _generate_candidate_pairs(prefix_memberships, block_size)
        .withColumn("counts", lit(True))
        .unionByName(
            _generate_candidate_pairs(combinations, block_size),
            allowMissingColumns=True,
        )
        .groupBy("member_a", "member_b", "spare")
        .agg(count("counts").alias("meetings"))
        .filter(col("meetings") + col("spare") >= min_shared)
    )
    for side in "ab":
        renamed = members.toDF(*[f"{name}_{side}" for name in members.columns])
        candidates = lookup_join(candidates, renamed, [f"member_{side}"], "inner")
    return _add_uncounted_groups(candidates, large_memberships).filter(
        col("shared") >= min_shared
    )


def _largest_groups(
    large_memberships: DataFrame, suffix_length: int, few_groups_threshold: int
) -> DataFrame:
    """Collect each member's large groups into `largest`, which is complete unless `has_many` is set.

    The `suffix_length` largest are also listed in `set_aside`. The smallest of those is `cut`, the
    prefix filter's cutoff.
    """
    window = Window.partitionBy("member").orderBy(desc("size"), desc("group"))
    in_suffix = col("place") <= suffix_length
    return (
        large_memberships.withColumn("place", row_number().over(window))
        .filter(col("place") <= max(few_groups_threshold + 1, suffix_length))
        .groupBy("member")
        .agg(
            (count("*") > few_groups_threshold).alias("has_many"),
            sort_array(collect_list("group")).alias("largest"),
            collect_list(when(in_suffix, col("group"))).alias("set_aside"),
            F.min(when(in_suffix, struct("size", "group"))).alias("cut"),
        )
    )


def _group_combinations(members: DataFrame, combination_size: int) -> DataFrame:
    """Return memberships in composite groups, each combining `combination_size` large groups."""
    df = members.select("member", "largest", array_size("largest").alias("spare"))
    choice_cols = [f"choice_{i}" for i in range(combination_size)]
    for prev_col, choice_col in zip([None, *choice_cols], choice_cols):
        df = df.withColumn(choice_col, explode("largest"))
        df = df.filter(col(choice_col) > col(prev_col)) if prev_col else df
    group_sizes = (
        df.groupBy(*choice_cols).agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return lookup_join(df, group_sizes, choice_cols, "inner").select(
        "member",
        array(*choice_cols).alias("group"),
        "size",
        "spare",
        lit(True).alias("proposes"),
    )


def _generate_candidate_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Return one row per group and member pair in which at least one member has `proposes` set.

    Large groups are salted into blocks of members, and each pair of blocks gets its own join key,
    so no key produces more than about `block_size` squared pairs in one task.
    """
    num_blocks = ceil(col("size") / block_size)
    block_id = pmod(xxhash64("member"), num_blocks)
    all_block_ids = explode(sequence(lit(0).cast("long"), num_blocks - 1))
    left, right = [
        memberships.select(
            "group",
            *[
                col(name).alias(f"{name}_{side}")
                for name in ("member", "spare", "proposes")
            ],
            block_id.alias(f"block_{side}"),
            all_block_ids.alias(f"block_{other_side}"),
        )
        for side, other_side in ("ab", "ba")
    ]
    return (
        left.filter("proposes_a")
        .join(right.hint("merge"), ["group", "block_a", "block_b"])
        .filter((col("member_a") < col("member_b")) | ~col("proposes_b"))
        .select(
            least("member_a", "member_b").alias("member_a"),
            greatest("member_a", "member_b").alias("member_b"),
            least("spare_a", "spare_b").alias("spare"),
        )
    )


def _add_uncounted_groups(
    candidates: DataFrame, large_memberships: DataFrame
) -> DataFrame:
    """Compute exact overlap counts by adding the shared large groups not yet counted.

    If both members have few large groups, none of those has been counted, so their lists are
    intersected. For any other pair, both prefixes cover every group below the lower of the two
    cutoffs, so each uncounted shared group is in the suffix of the member with that lower cutoff.
    """
    uses_prefix_filter = col("has_many_a") | col("has_many_b")
    intersection_size = when(
        ~uses_prefix_filter, array_size(array_intersect("largest_a", "largest_b"))
    )
    a_has_lower_cutoff = col("cut_a") <= col("cut_b")
    suffix_groups = when(a_has_lower_cutoff, col("set_aside_a")).otherwise(
        col("set_aside_b")
    )
    pair_cols = ["member_a", "member_b", "groups_a", "groups_b"]
    probes = candidates.select(
        *pair_cols,
        (col("meetings") + zeroifnull(intersection_size)).alias("meetings"),
        when(a_has_lower_cutoff, col("member_b"))
        .otherwise(col("member_a"))
        .alias("member"),
        explode_outer(when(uses_prefix_filter, suffix_groups)).alias("group"),
    )
    return (
        lookup_join(probes, large_memberships, ["member", "group"])
        .groupBy(*pair_cols)
        .agg((F.max("meetings") + count("size")).alias("shared"))
    )
