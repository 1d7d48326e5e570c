"""Link subject IDs that are one person: connected components over shared identifiers.

The graph is bipartite: subject IDs on one side, identifier values (email,
national ID, phone) on the other. Components are found by min-label
propagation done with joins and aggregations: each identifier takes the
smallest label of its subjects, each subject the smallest label of its
identifiers, and labels then jump to their own label's label. Each round is
a distributed job; the lineage is cut with ``checkpoint()`` under the
session's checkpoint directory, and the loop stops when no label changes.

Identifiers carried by more than ``max_subjects`` distinct IDs are treated as
placeholders (shared inboxes, test accounts) and link nothing, so no
identifier node has unbounded degree; no pairs of subjects are ever
materialized.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privara.functions.text import digits_only, national_phone_digits

_log = logging.getLogger(__name__)


def _identifiers() -> dict[str, Column]:
    """What identifies a person in a customer row, by kind; NULL and empty values identify nobody."""
    return {"email": F.lower(F.trim("EMAIL")), "national_id": digits_only(F.col("TCNUMBER")), "phone": national_phone_digits(F.col("TELNR"))}


def _facts(values: dict[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])


def assign_owners(orphans: DataFrame, known: DataFrame) -> DataFrame:
    """``orphans`` with ``owner_id`` and ``evidence`` in front: whose rows these are, and which identifiers show it.

    An identifier is evidence if exactly one subject of ``known`` carries it, so
    shared and placeholder values are none. Evidence that names different subjects
    gives no ``owner_id``. Owners are looked up once for each distinct set of
    identifiers; the smallest and greatest ID of an identifier tell whether it has
    one owner, so the many subjects of a placeholder are never listed.
    """
    facts = known.where("ID is not null").select("ID", F.inline(_facts(_identifiers()))).where("value != ''")
    owners = facts.groupBy("kind", "value").agg(F.min("ID").alias("owner"), F.max("ID").alias("_other")).where("owner = _other")
    asked = {f"_{kind}": F.coalesce(value, F.lit("")) for kind, value in _identifiers().items()}
    rows = orphans.select("*", *[value.alias(name) for name, value in asked.items()])
    sets = rows.select(*asked).distinct().select(*asked, F.inline(_facts({name[1:]: F.col(name) for name in asked})))
    found = sets.join(owners, ["kind", "value"]).groupBy(*asked).agg(
        F.when(F.min("owner") == F.max("owner"), F.min("owner")).alias("owner_id"), F.array_sort(F.collect_set("kind")).alias("evidence")
    )
    evidence = F.coalesce("evidence", F.array().cast("array<string>")).alias("evidence")
    return rows.join(found, list(asked), "left").select("owner_id", evidence, *orphans.columns)


def identity_edges(people: DataFrame, subject: str = "ID") -> DataFrame:
    """Distinct (``ID``, ``kind``, ``value``) identifier facts of each subject."""
    base = people.where(F.col(subject).isNotNull()).select(F.col(subject).alias("ID"), "EMAIL", "TCNUMBER", "TELNR")
    facts = base.select(
        "ID",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("kind"), F.lower(F.trim("EMAIL")).alias("value")),
                F.struct(F.lit("national_id").alias("kind"), digits_only(F.col("TCNUMBER")).alias("value")),
                F.struct(F.lit("phone").alias("kind"), national_phone_digits(F.col("TELNR")).alias("value")),
            )
        ).alias("f"),
    ).select("ID", "f.kind", "f.value")
    return facts.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def linking_edges(edges: DataFrame, max_subjects: int = 100) -> DataFrame:
    """Edges (``ID``, ``node``) of identifiers shared by 2..``max_subjects`` subjects.

    Node sizes come from an aggregation (combined map-side), so a placeholder
    carried by a huge number of subjects never lands whole in one task.
    """
    with_node = edges.select("ID", F.concat_ws(":", "kind", "value").alias("node"))
    sizes = with_node.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    linking = sizes.where((F.col("n") >= 2) & (F.col("n") <= max_subjects)).select("node")
    return with_node.join(linking, "node", "left_semi")


def _label_total(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)")).alias("t")).first()["t"]


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``ID``, ``group_id`` (least ID of its component) for every subject with an edge.

    Labels only ever decrease, so the rounds have converged exactly when the
    (exact, decimal) sum of all labels stops changing; that check is one small
    aggregation instead of a join of old and new labels.
    """
    e = edges.checkpoint()
    labels = e.select("ID", F.col("ID").alias("label")).distinct().checkpoint()
    total = _label_total(labels)
    for round_no in range(1, max_rounds + 1):
        node_min = e.join(labels, "ID").groupBy("node").agg(F.min("label").alias("node_label"))
        offered = e.join(node_min, "node").groupBy("ID").agg(F.min("node_label").alias("offer"))
        step = labels.join(offered, "ID", "left").select(
            "ID", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        parent = step.select(F.col("ID").alias("label"), F.col("label").alias("grand"))
        labels = step.join(parent, "label", "left").select(
            "ID", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint()
        new_total = _label_total(labels)
        _log.info("linkage round %d: label total %s", round_no, new_total)
        if new_total == total:
            return labels.withColumnRenamed("label", "group_id")
        total = new_total
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def link_identities(people: DataFrame, subject: str = "ID", max_subjects: int = 100) -> DataFrame:
    """``ID``, ``group_id``, ``group_size`` for every distinct non-NULL subject."""
    subjects = people.where(F.col(subject).isNotNull()).select(F.col(subject).alias("ID")).distinct()
    edges = linking_edges(identity_edges(people, subject), max_subjects)
    groups = connected_components(edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    # Subjects without a link, usually most of them, are groups of their own.
    return subjects.join(groups.join(sizes, "group_id"), "ID", "left").select(
        "ID", F.coalesce("group_id", "ID").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")
    )
