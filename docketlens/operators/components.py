"""Connected components of entities linked through shared keys.

Entities (for example dockets) are linked when they share a key value (an
offense tracking number, an originating docket).  Components are found by
label propagation through the keys: every entity starts with its own id as
label; each round, every key takes the smallest label among its entities, and
every entity takes the smallest label among its keys.  Each round then
shortcuts: an entity takes the label of its label (a label is always an
entity of the same component, with a label no larger), so a chain of linked
entities is followed in jumps that double instead of one link per round.
Labels only decrease and the loop ends when no label changes; the final label
is the smallest id in the component.

Every aggregation is partial before its shuffle, and every join on a key or
label that may be hot has stored tables on both sides, so adaptive execution
can split the hot key over tasks.  Storing each round's labels also cuts
lineage and lets a lost executor be recovered from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(memberships: DataFrame, entity: str = "entity", key: str = "key",
                         entities: DataFrame | None = None) -> DataFrame:
    """(entity, component) with component the smallest entity id of its group.

    ``memberships`` holds (entity, key) pairs; pairs with a null are ignored.
    ``entities`` optionally lists entities that have no keys, which become
    components of one.
    """
    links = stored(memberships.select(F.col(entity).alias("e"), F.col(key).alias("k"))
                   .where(F.col("e").isNotNull() & F.col("k").isNotNull())
                   .distinct(), "links")
    nodes = links.select("e")
    if entities is not None:
        nodes = nodes.unionByName(entities.select(F.col(entity).alias("e")))
    labels = stored(nodes.where(F.col("e").isNotNull()).distinct()
                    .withColumn("label", F.col("e")), "labels")
    changed = True
    while changed:
        key_label = stored(links.join(labels, "e").groupBy("k").agg(F.min("label").alias("kl")),
                           "key-labels")
        offered = links.join(key_label, "k").groupBy("e").agg(F.min("kl").alias("offered"))
        hooked = stored(labels.join(offered, "e", "left")
                        .select("e", F.col("label").alias("before"),
                                F.least("label", "offered").alias("label")), "hooked")
        of_label = hooked.select(F.col("e").alias("label"), F.col("label").alias("jump"))
        updated = stored(hooked.join(of_label, "label")
                         .select("e", "before", F.col("jump").alias("label")), "labels")
        changed = not updated.where(F.col("label") < F.col("before")).isEmpty()
        labels = updated.select("e", "label")
    return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))
