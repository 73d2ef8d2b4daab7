"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Each round takes the smallest label among an id's neighbours and then follows that
    label's own label, so long chains shorten quickly. Minimums are taken before rows are
    sent, so an id with very many links is no burden. Rounds are stored in the shared
    checkpoint folder.
    """
    both = stored(links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    while True:
        labels = stored(labels)
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("of"))
                .agg(F.min("component").alias("near")))
        step = (labels.join(near, labels["id"] == near["of"])
                .select("id", F.col("component").alias("was"), F.least("component", "near").alias("to")))
        ahead = labels.select(F.col("id").alias("to"), F.col("component").alias("ahead"))
        step = stored(step.join(ahead, "to", "left").select("id", "was", F.least("to", "ahead").alias("component")))
        labels = step.select("id", "component")
        if not step.where("was != component").limit(1).count():
            return labels
