"""In which order load scripts must run, from the tables they read and write.

Scripts and tables form a graph. It is never turned into pairs of scripts, of which
a table with many readers and writers would make too many: whatever scripts tell
each other is first reduced to one row per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.session import written_table


#: Times that known ways are doubled after each hearing from neighbours.
JUMPS = 3


def _total(labels: DataFrame, column: str) -> object:
    return labels.agg(F.sum(F.col(column).cast("decimal(38,0)"))).first()[0]


def script_circles(scripts: DataFrame, refs: DataFrame) -> DataFrame:
    """``script_id, circle``: the smallest script among those that need each other.

    Each script learns the smallest one that it needs, directly or through others,
    and the smallest one that needs it. Where both are the same, that script's
    circle is found. Two others can only share a circle if they agree on both, so
    the search goes on within each such class, and a script alone in its class is
    in no circle. In each step scripts hear from their neighbours, and also what the
    smallest script they know of has heard, which shortens long ways.
    """
    reads, writes = (refs.where(F.col("access") == a).select("script_id", "table_name") for a in ("read", "write"))
    needs, needed = F.lit("needs").alias("way"), F.lit("needed").alias("way")
    tellers = written_table(writes.select(needs, "*").unionByName(reads.select(needed, "*")))
    hearers = written_table(reads.select(needs, "*").unionByName(writes.select(needed, "*")))
    left = written_table(scripts.select("script_id", F.lit("").alias("class")))
    found = []
    while not left.isEmpty():
        tell, hear = (written_table(side.join(left, "script_id")) for side in (tellers, hearers))
        lowest = written_table(left.select("script_id", F.explode(F.array(F.lit("needs"), F.lit("needed"))).alias("way"), F.col("script_id").alias("low")))
        total = None
        while True:
            told = tell.join(lowest, ["script_id", "way"]).groupBy("way", "class", "table_name").agg(F.min("low").alias("low"))
            heard = hear.join(told, ["way", "class", "table_name"]).select("script_id", "way", "low")
            further = lowest.select(F.col("script_id").alias("low"), "way", F.col("low").alias("further"))
            known = lowest.join(further, ["low", "way"]).select("script_id", "way", F.col("further").alias("low"))
            lowest = written_table(known.unionByName(heard).groupBy("script_id", "way").agg(F.min("low").alias("low")))
            before, total = total, _total(lowest, "low")
            if total == before:
                break
        ends = lowest.groupBy("script_id").agg(*(F.min(F.when(F.col("way") == w, F.col("low"))).alias(w) for w in ("needs", "needed")))
        ends = written_table(ends.join(left, "script_id"))
        shared = ends.groupBy("class", "needs", "needed").agg(F.count("*").alias("n"), F.min("script_id").alias("script_id"))
        alone = shared.where("n = 1 AND needs <> needed").select("script_id", F.col("script_id").alias("circle"))
        found += [ends.where("needs = needed").select("script_id", F.col("needs").alias("circle")), alone]
        left = ends.where("needs <> needed").join(alone, "script_id", "left_anti")
        left = written_table(left.select("script_id", F.concat_ws(" ", "needs", "needed").alias("class")))
    circles = scripts.select("script_id", F.lit(None).cast("long").alias("circle")).limit(0)
    for part in found:
        circles = circles.unionByName(part)
    return circles


def _stages(circles: DataFrame, ends: DataFrame) -> DataFrame:
    """``circle, stage``: one more than the greatest stage among the circles that each one needs.

    ``ends`` tells which tables a circle reads and writes. Each circle keeps the one
    that it waits for longest (``after``), ``steps`` stages before it. Following these
    two and more at a time passes on late stages sooner than from neighbour to neighbour.
    """
    stages = written_table(circles.select("circle", F.lit(1).alias("stage"), F.lit(0).alias("steps"), F.col("circle").alias("after")).distinct())
    total = None
    while True:
        writer = F.struct("stage", "circle")
        loaded = ends.where("writes").join(stages, "circle").groupBy("table_name")
        loaded = loaded.agg(F.max(writer).alias("any"), F.max(F.when(~F.col("own"), writer)).alias("others"))
        needed = ends.where("reads").join(loaded, "table_name").select("circle", F.when(F.col("own"), F.col("others")).otherwise(F.col("any")).alias("w"))
        heard = needed.where("w IS NOT NULL").select("circle", (F.col("w.stage") + 1).alias("stage"), F.lit(1).alias("steps"), F.col("w.circle").alias("after"))
        latest = F.max(F.struct("stage", -F.col("steps"), "steps", "after")).alias("w")
        stages = written_table(heard.unionByName(stages).groupBy("circle").agg(latest).select("circle", "w.stage", "w.steps", "w.after"))
        for _ in range(JUMPS):
            near, far = stages.alias("near"), stages.alias("far")
            later = F.greatest("near.stage", F.col("far.stage") + F.col("near.steps")).alias("stage")
            jumped = near.join(far, F.col("near.after") == F.col("far.circle"))
            stages = written_table(jumped.select("near.circle", later, (F.col("near.steps") + F.col("far.steps")).alias("steps"), "far.after"))
        before, total = total, _total(stages, "stage")
        if total == before:
            return stages.select("circle", "stage")


def load_order(scripts: DataFrame, refs: DataFrame) -> DataFrame:
    """The earliest stage in which each script can run: ``script_id, stage, circle_id``.

    ``refs`` holds ``script_id, table_name, access`` (read or write). A script needs
    all others that write a table it reads. Stage 1 needs no other script; each other
    stage comes after those it needs. Scripts that need each other, directly or
    through others, share a stage and the ``circle_id`` of their smallest script;
    it is null for all others.
    """
    scripts = written_table(scripts.select(F.col("script_id").cast("long").alias("script_id")).distinct())
    refs = written_table(refs.select("script_id", "table_name", "access").distinct())
    circles = written_table(script_circles(scripts, refs))
    # At most one circle both reads and writes a table: two such would need each other.
    ends = refs.join(circles, "script_id").groupBy("circle", "table_name").agg(
        F.bool_or(F.col("access") == "read").alias("reads"), F.bool_or(F.col("access") == "write").alias("writes")
    )
    ends = written_table(ends.withColumn("own", F.col("reads") & F.col("writes")))
    stages = _stages(circles, ends)
    sizes = circles.groupBy("circle").agg(F.count("*").alias("n"))
    return circles.join(stages, "circle").join(sizes, "circle").select("script_id", "stage", F.when(F.col("n") > 1, F.col("circle")).alias("circle_id"))
