"""Report row visibility and lookup-key checks.

Report rows (settlement headers and details) belong to a broker position
and a monthly period. A user sees a position in a period when it lies under
a position the user holds then, under a position held by the holder of a
position the user has a live ``POS`` grant on, or anywhere when the user has
a live ``ALL`` grant. The hierarchy arrives as a ready-made closure per
period (ancestor, descendant, period, holder of the ancestor), so no
recursion is needed: visibility is a pair of key joins on (period, position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


POS_GRANT = "POS"
ALL_GRANT = "ALL"


def live_grants(grants: DataFrame, now) -> DataFrame:
    return grants.filter(F.col("removed_at") > F.lit(now).cast("timestamp"))


def position_holders(links: DataFrame) -> DataFrame:
    """(period, position, holder) from the self pairs of the closure; NULL holders hold nothing."""
    return links.filter(
        (F.col("ancestor_position") == F.col("descendant_position")) & F.col("holder_user").isNotNull()
    ).select("period_id", F.col("ancestor_position").alias("position"), F.col("holder_user").alias("holder")).distinct()


def visible_positions(grants: DataFrame, links: DataFrame, now) -> DataFrame:
    """Distinct (user, period, position) pairs a user may see."""
    holders = position_holders(links)
    live = live_grants(grants, now)
    # Whose held positions a user sees through: the user, and per period the
    # holder of each position the user has a POS grant on.
    own = holders.select("period_id", F.col("holder").alias("user_name"), F.col("holder").alias("via"))
    pos = live.filter(F.col("grant_type") == POS_GRANT).select("user_name", F.col("grant_value").alias("__g"))
    through = pos.join(holders, pos["__g"] == holders["position"].cast("string"), "inner").select(
        "period_id", "user_name", F.col("holder").alias("via")
    )
    via = own.unionByName(through).distinct()
    held = holders.select("period_id", F.col("holder").alias("__h"), F.col("position").alias("__a"))
    roots = via.join(held, (via["period_id"] == held["period_id"]) & (via["via"] == held["__h"]), "inner").select(
        via["period_id"], "user_name", "__a"
    ).distinct()
    tree = links.select(
        F.col("period_id").alias("__p"), F.col("ancestor_position").alias("__anc"), F.col("descendant_position").alias("position")
    )
    seen = roots.join(tree, (roots["period_id"] == tree["__p"]) & (roots["__a"] == tree["__anc"]), "inner").select(
        "user_name", "period_id", "position"
    )
    # A user with a live ALL grant sees each position of each period.
    every = links.select("period_id", F.col("descendant_position").alias("position")).distinct()
    auditors = live.filter(F.col("grant_type") == ALL_GRANT).select("user_name").distinct()
    out = seen.unionByName(auditors.crossJoin(every))
    out = out.distinct()
    return out.filter(F.col("position").isNotNull() & F.col("period_id").isNotNull())


def visible_rows(rows: DataFrame, visible: DataFrame, user: str) -> DataFrame:
    """Report rows (with ``position_id`` and ``period_id``) one user may see."""
    v = visible.filter(F.col("user_name") == user).select(
        F.col("period_id").alias("__p"), F.col("position").alias("__pos")
    )
    return rows.join(v, (rows["period_id"] == v["__p"]) & (rows["position_id"] == v["__pos"]), "left_semi")


def duplicate_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """Keys of ``df`` (a key expression column) seen more than once, with counts."""
    return (
        df.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(source).alias("source"), "key", "occurrences")
    )


def duplicate_dimension_keys(brokers: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Lookup keys that would multiply rows: live broker code-subcode and classifier domain:code."""
    live = brokers.filter(F.col("removed_at") == F.lit("2200-01-01 00:00:00").cast("timestamp"))
    b = live.select(F.concat_ws("-", "broker_code", "sub_code").alias("__key"))
    r = ref_codes.select(F.concat_ws(":", "domain", "code").alias("__key"))
    return duplicate_keys(b, "__key", "brokers").unionByName(duplicate_keys(r, "__key", "ref_codes"))
