"""Classes of linked documents: connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import written


def linked_classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id of its class) for every id in the pairs ``a``, ``b``.

    Each round gives a document the smallest class among its neighbours, then the class
    of that class; the number of rounds grows with the logarithm of the longest chain.
    Every round is written, so a lost executor repeats one round at most.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = written(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("class_id")), "classes")
    while True:
        near = (both.join(classes, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class_id").alias("near"))
                .join(classes, F.col("a") == F.col("id"))
                .select("id", F.col("class_id").alias("before"), F.least("near", "class_id").alias("next")))
        above = classes.select(F.col("id").alias("next"), F.col("class_id").alias("above"))
        moved = written(near.join(above, "next", "left").select("id", "before", F.least("next", "above").alias("class_id")), "classes")
        classes = moved.select("id", "class_id")
        if moved.filter("class_id < before").isEmpty():
            return classes
