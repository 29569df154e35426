"""Set similarity join: find overlapping sets without generating all pairs for every member.

Sets are given as distinct ``(owner, member)`` rows. A member's *width* is the number of sets that
contain it. Narrow members yield few pairs, which are counted directly. A *wide* member, such as a
probe present in every set, would yield all pairs, so it is handled by prefix filtering (Chaudhuri,
Ganti and Kaushik, ICDE 2006): two sets that share k members still share one after any k - 1 are
pruned from the smaller set. Each set's widest members are pruned during candidate generation and
then checked only for candidate pairs. The result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from talkmill.runtime import materialize


def compute_set_sizes(memberships: DataFrame) -> DataFrame:
    """Return the set ``size`` for each ``owner``."""
    return memberships.groupBy("owner").agg(count("*").alias("size"))


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    min_percent: int,
    *,
    max_narrow_width: int = 16,
) -> DataFrame:
    """Find pairs that share at least `min_shared` members and `min_percent` of the smaller set.

    Returns ``owner`` (the smaller set), ``other`` and ``shared``. `memberships` is read several
    times, so it should be cheap to scan.
    """
    thresholds = compute_set_sizes(memberships).withColumn(
        "needed", expr(f"greatest({min_shared}, (size * {min_percent} + 99) div 100)")
    )
    widths = (
        memberships.groupBy("member").agg(count("*").alias("width")).filter("width > 1")
    )
    entries = materialize(
        memberships.join(widths, "member").join(
            thresholds.filter("size >= needed"), "owner"
        )
    )

    wide_entries = entries.filter(f"width > {max_narrow_width}")
    wide_entries = wide_entries.join(
        _find_prunable_widths(wide_entries), ["owner", "width"], "left"
    )
    prefix_entries = entries.filter(f"width <= {max_narrow_width}").unionByName(
        wide_entries.filter("set_aside IS NULL").drop("set_aside")
    )
    other_entries = entries.selectExpr("member", "owner AS other", "size AS other_size")
    candidates = materialize(
        prefix_entries.join(other_entries, "member")
        .filter("size < other_size OR (size = other_size AND owner < other)")
        .groupBy("owner", "other", "needed")
        .agg(count("*").alias("shared"))
    )
    suffix_matches = (
        candidates.drop("shared")
        .join(wide_entries.filter("set_aside").select("owner", "member"), "owner")
        .join(
            wide_entries.selectExpr("owner AS other", "member"),
            ["other", "member"],
            "semi",
        )
        .selectExpr("owner", "other", "needed", "1L AS shared")
    )
    return (
        candidates.unionByName(suffix_matches)
        .groupBy("owner", "other", "needed")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared >= needed")
        .drop("needed")
    )


def _find_prunable_widths(wide_entries: DataFrame) -> DataFrame:
    """Return each owner's largest widths whose cumulative member count is below its threshold."""
    widest_first = Window.partitionBy("owner").orderBy(desc("width"))
    return (
        wide_entries.groupBy("owner", "needed", "width")
        .agg(count("*").alias("members"))
        .withColumn("set_aside", F.sum("members").over(widest_first) < col("needed"))
        .filter("set_aside")
        .select("owner", "width", "set_aside")
    )
