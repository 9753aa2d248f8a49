"""Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are leaves, ordered by id within their group (say, a language). Every eight
consecutive nodes become the digest of their digests until one is left, the
group's subroot; subroots in the order of groups become the root in the same way.
A node is stored as a row that names its parent and holds its siblings' digests.

To prove rows, a recursive query climbs from the leaves to the root. Leaves of one
run of eight share their way from the run upwards, so a run climbs as one row with
a folded digest for each of its leaves: siblings are appended once, not eight times.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from weft.llm.components import stored

RUN = 8

# Siblings stand left and right of the node that climbs, and its parent is the digest of all.
CLIMB_SQL = """
WITH RECURSIVE climb (run, node, folded, proof) AS (
    SELECT node, node, folded, CAST('' AS BINARY) FROM {runs}
    UNION ALL
    SELECT c.run, l.parent,
           transform(c.folded, f -> unhex(sha2(lower(hex(concat(l.before, f, l.after))), 256))),
           concat(c.proof, l.before, l.after)
    FROM climb c JOIN {links} l ON c.node = l.node
)
SELECT run, folded, proof FROM climb WHERE node = {root}
"""
_LINKS = "node long, parent long, before binary, after binary"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: ``-`` for a null field, else its length in UTF-8 bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(parts: Column) -> Column:
    """Digest of an array of digests, taken as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(_joined(parts))), 256))


def _joined(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda all_, one: F.concat(all_, one))


def _others(members: Column, at: Column) -> tuple[Column, Column]:
    """Digests of the members before and after the one at a place from 0."""
    digests = F.transform(members, lambda m: m["digest"])
    return _joined(F.slice(digests, 1, at)), _joined(F.slice(digests, at + 2, RUN))


def _in_order(df: DataFrame, group: str, order: list[Column], label: str) -> DataFrame:
    """Rows sorted by group and ``order``, with ``start`` (place of the group's first row), ``count`` and ``number``.

    The sort spreads a group over many tasks. What it takes to number the rows is one
    count for each task and group.
    """
    rows = stored(df.orderBy(F.col(group).asc_nulls_first(), *order)
                  .withColumn("task", F.spark_partition_id())
                  .withColumn("nth", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), label)
    tasks = rows.groupBy("task").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped"))
    same = Window.partitionBy("of")
    pieces = (rows.groupBy("task", F.col(group).alias("of")).agg(F.count("*").alias("n"), F.min("nth").alias("first"))
              .join(tasks, "task")
              .select(F.col("task").alias("piece"), "of", "skipped", F.sum("n").over(same).alias("count"),
                      F.min(F.col("skipped") + F.col("first")).over(same).alias("start")))
    return (rows.join(pieces, (rows["task"] == pieces["piece"]) & rows[group].eqNullSafe(pieces["of"]))
            .withColumn("number", F.col("skipped") + F.col("nth") - F.col("start"))
            .drop("task", "nth", "piece", "of", "skipped"))


def _grow(nodes: DataFrame, largest: int, level: int, span: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Build trees on ``nodes`` (start, count, number, node, digest), the largest of which has ``largest``.

    Returns the node left of each tree, the links of all others and the last level.
    Nodes are numbered by level and place, ``span`` places a level.
    """
    links, left = [], nodes.where("count = 1")
    while largest > 1:
        level += 1
        member = F.struct("number", "node", "digest")
        runs = stored(nodes.where("count > 1").groupBy("start", "count", F.floor(F.col("number") / RUN).alias("run"))
                      .agg(F.sort_array(F.collect_list(member)).alias("members"))
                      .withColumn("parent", F.lit(level * span) + F.col("start") + F.col("run")), "nodes")
        before, after = _others(F.col("members"), F.col("at"))
        links.append(runs.select("parent", "members", F.posexplode("members").alias("at", "member"))
                     .select("member.node", "parent", before.alias("before"), after.alias("after")))
        nodes = runs.select("start", F.ceil(F.col("count") / RUN).alias("count"), F.col("run").alias("number"),
                            F.col("parent").alias("node"), _digest(F.transform("members", lambda m: m["digest"])).alias("digest"))
        left = left.union(nodes.where("count = 1"))
        largest = -(-largest // RUN)
    return left, links, level


@contextmanager
def _any_number_of_rows(spark: SparkSession):
    """Recursive queries end with an error at a million rows unless told otherwise."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def prove_rows(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
               leaf_col: str = "leaf", received_col: str = "received") -> DataFrame:
    """Build the manifest of ``leaves`` and check what was received against it.

    ``leaf_col`` is a row's digest (64 hexadecimal signs) and ``received_col`` the
    digest of the row as it arrived. Returns one row per leaf: ``id_col``, leaf,
    subroot, root, proof (its siblings' digests from the leaf to the root, 64 signs
    each) and folded_root, the root that the received digest and the proof give. It
    equals the root only if the row is unchanged.

    Rows without a group come first, as a group of their own, and rows without an id
    first in their group; rows with the same id are ordered by digest. The only leaf of
    the only group is the root itself, with an empty proof. No leaves give no rows.
    Other columns are not read.
    """
    spark = leaves.sparkSession
    rows = _in_order(leaves.select(F.col(id_col).alias("id"), F.col(group_col).alias("part_of"),
                                   F.unhex(leaf_col).alias("digest"), F.unhex(received_col).alias("received")),
                     "part_of", [F.col("id").asc_nulls_first(), F.col("digest"), F.col("received")], "leaves")
    member = F.struct("number", "id", "digest", "received")
    span, largest = rows.agg(F.count("*"), F.max("count")).first()
    largest = largest or 1
    runs = stored(rows.groupBy("start", "count", F.floor(F.col("number") / RUN).alias("run"))
                  .agg(F.sort_array(F.collect_list(member)).alias("members"))
                  .withColumn("node", F.when(F.col("count") == 1, F.col("start"))
                              .otherwise(F.lit(span) + F.col("start") + F.col("run"))), "runs")

    digests = F.transform("members", lambda m: m["digest"])
    nodes = runs.select("start", F.ceil(F.col("count") / RUN).alias("count"), F.col("run").alias("number"), "node",
                        F.when(F.col("count") == 1, F.col("members")[0]["digest"]).otherwise(_digest(digests)).alias("digest"))
    subroots, links, level = _grow(nodes, -(-largest // RUN), 1, span)
    subroots = stored(subroots.select(F.col("start").alias("of"), "node", "digest"), "subroots")
    # All subroots are leaves of one more tree.
    tops = _in_order(subroots.withColumn("all", F.lit(0)), "all", [F.col("of")], "tops")
    top, more, _ = _grow(tops.select("start", "count", "number", "node", "digest"), subroots.count(), level, span)
    root = top.select("node", F.lower(F.hex("digest"))).first() or (-1, "")
    table = spark.createDataFrame([], _LINKS)
    for one in links + more:
        table = table.union(one)

    def folded(m: Column, at: Column) -> Column:
        before, after = _others(F.col("members"), at)
        return F.unhex(F.sha2(F.lower(F.hex(F.concat(before, m["received"], after))), 256))

    first = runs.select("node", F.when(F.col("count") == 1, F.transform("members", lambda m: m["received"]))
                        .otherwise(F.transform("members", folded)).alias("folded"))
    with _any_number_of_rows(spark):
        climbed = stored(spark.sql(CLIMB_SQL, runs=first, links=stored(table, "links"), root=root[0]), "proofs")

    before, after = _others(F.col("members"), F.col("at"))
    return (runs.drop("run").join(climbed.withColumnRenamed("run", "node"), "node")
            .join(subroots.select(F.col("of").alias("start"), F.col("digest").alias("subroot")), "start")
            .select("members", "folded", "proof", "subroot", F.posexplode("members").alias("at", "m"))
            .select(F.col("m.id").alias(id_col), F.lower(F.hex("m.digest")).alias("leaf"),
                    F.lower(F.hex("subroot")).alias("subroot"), F.lit(root[1]).alias("root"),
                    F.lower(F.hex(F.concat(before, after, "proof"))).alias("proof"),
                    F.lower(F.hex(F.get("folded", F.col("at")))).alias("folded_root")))
