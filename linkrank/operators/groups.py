"""Node-to-group assignments. Group sizes can be skewed: one group may hold most of the nodes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from linkrank.operators.graph import join_endpoint_values
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import checkpoint_partitioned


@dataclass(frozen=True)
class Grouping:
    """``members`` has ``size`` rows of ``node``, ``label`` and any other columns, all numeric."""

    members: DataFrame
    size: int

    def merged_by(self, parent: Grouping) -> Grouping:
        """Merge groups according to ``parent``, a grouping of a subset of their labels."""
        new_labels = parent.members.selectExpr("node AS label", "label AS new_label")
        joined = skew_join(
            self.members, new_labels, ["label"], "left", lookup_rows=parent.size
        )
        relabelled = joined.withColumn("label", coalesce("new_label", "label")).drop(
            "new_label"
        )
        return Grouping(checkpoint_partitioned(relabelled), self.size)

    def at_both_ends(self, edges: DataFrame) -> DataFrame:
        """Replace the ``src`` and ``dst`` of ``edges`` with their rows in ``members``."""
        return join_endpoint_values(edges, self.members, self.size)

    def named(self, attributes: DataFrame | None = None) -> DataFrame:
        """Return ``members`` with ``label`` replaced by ``group_id`` (the smallest node id) and
        ``group_size``. Also left-join ``attributes``, which must have at most one row per label.
        """
        groups = self.members.groupBy("label").agg(
            expr("min(node) AS group_id"), expr("count(*) AS group_size")
        )
        if attributes is not None:
            groups = groups.join(attributes, "label", "left")
        return skew_join(self.members, groups, ["label"], lookup_rows=self.size).drop(
            "label"
        )
