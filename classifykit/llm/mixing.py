"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words. Sources receive blocks by
highest quotients target / (2k + 1), and each source's blocks are handed to its
shards the same way. Inside a shard, documents lie end to end in a seeded
order, and the shard's quota takes its first blocks, starting over once when a
source is wanted more than once. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classifykit.llm.storage import read_table, settled, stored

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn. The
    total, ``share`` times all sizes, is split by weight; no source exceeds
    ``most`` times its size, and what it cannot take goes to the others by
    weight. Filling sources in the order of size per weight settles this in
    one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    filled = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")).withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    filled = filled.withColumn("level", left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    full = F.col("most") <= F.col("level") * F.col("weight")
    rest = F.max(F.when(~full, F.col("level"))).over(everywhere)
    return filled.select("source", "source_size", F.when(full, F.col("most")).otherwise(rest * F.col("weight")).alias("target"))


def highest_quotients(rows: DataFrame, group: list[str], name: str, value: str, seats: Column) -> DataFrame:
    """Add ``quota``: the seats of each row of a group by Sainte-Laguë's method.

    ``seats`` is the number that the group has to give. Each row's rounded
    proportional share is right but for a few seats; those are added to the
    highest next quotients, or taken from the lowest granted ones.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))
    exact = F.coalesce(F.col(value) * F.col("__seats") / F.nullif(F.sum(value).over(whole), F.lit(0.0)), F.lit(0.0))
    first = rows.withColumn("__seats", seats.cast("bigint")).withColumn("__first", F.floor(exact + 0.5)).withColumn("__missing", F.when(F.sum(value).over(whole) > 0, F.col("__seats") - F.sum("__first").over(whole)).otherwise(0).cast("bigint"))
    more = F.col("__missing") > 0
    last = F.when(more, F.col("__first") + F.col("__missing") - 1).otherwise(F.greatest(F.col("__first") + F.col("__missing"), F.lit(0)))
    steps = F.when(more, F.sequence("__first", last)).when((F.col("__missing") < 0) & (F.col("__first") > 0), F.sequence(F.col("__first") - 1, last))
    quotient = F.col(value) / (2 * F.col("__seat") + 1)
    order = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))
    order = order.orderBy(F.when(F.col("__missing") > 0, -quotient).otherwise(quotient), F.col(name))
    changed = (
        first.where("__missing != 0").withColumn("__seat", F.explode(steps)).withColumn("__rank", F.row_number().over(order))
        .where(F.col("__rank") <= F.abs("__missing"))
        .groupBy(*[F.col(c).alias(f"__{c}") for c in [*group, name]]).agg(F.sum(F.signum("__missing")).cast("bigint").alias("__change"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in [*group, name]]
    joined = first.join(changed, same, "left")
    return joined.select(*rows.columns, (F.col("__first") + F.coalesce("__change", F.lit(0))).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_words: int = 50_000,
    max_shards: int = 4096,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted, at most ``most`` times its size. Null and empty texts have
    size 0 and give nothing; documents without a source form a source of their
    own. Rows with equal ids and texts share a place in the seeded order, and each
    counts. Other columns are ignored. Shards follow from a hash of the id, so
    a source that holds much of the corpus is spread over up to ``max_shards``
    groups; every run gives the same result.
    """
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint")
    sizes = stored(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("size")), "mix-sizes")
    sources = capped_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words)
    sources = stored(highest_quotients(sources, [], "source", "target", blocks), "mix-sources").withColumn(
        "shards", F.least(F.lit(max_shards), F.ceil(F.col("source_size") / shard_words) + 1)
    )
    plan = F.broadcast(sources.withColumnRenamed("source", "__source")) if _is_small(sources) else sources.withColumnRenamed("source", "__source")
    placed = sizes.join(plan, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    placed = placed.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "shards"))

    shards = placed.groupBy("source", "shard").agg(F.sum("size").cast("double").alias("shard_size"), F.first("quota").alias("source_quota"))
    shards = highest_quotients(shards, ["source"], "shard", "shard_size", F.col("source_quota"))
    quotas = shards.select(F.col("source").alias("__source"), F.col("shard").alias("__shard"), F.col("shard_size").cast("bigint").alias("shard_size"), F.col("quota").alias("shard_quota"))
    laid = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("size").over(laid)
    lines = placed.withColumn("end", end).join(quotas, F.col("source").eqNullSafe(F.col("__source")) & (F.col("shard") == F.col("__shard")))
    words = F.col("shard_quota") * block_words
    start = F.col("end") - F.col("size")
    passes = [F.greatest(F.lit(0), F.least(F.col("size"), words - start - k * F.col("shard_size"))) for k in range(int(most))]
    return lines.select("doc_id", "size", "source_size", "target", sum(passes[1:], passes[0]).cast("bigint").alias("taken"), "source")


def _is_small(sources: DataFrame, most: int = 100_000) -> bool:
    return sources.count() <= most


def whole_copies(taken: DataFrame) -> DataFrame:
    """Add ``copies`` to rows of source, doc_id, size and taken, one per document.

    The copies of a source hold as many words as it gives to the mix, give or
    take half its longest text. Only the last document that a shard's quota
    reaches is wanted in part, so a source has at most one such row for each of
    its shards. They are rounded in a seeded order, and what one leaves over or
    takes too much is carried to the next.
    """
    part = F.col("taken") % F.col("size")
    rows = F.array_sort(F.collect_list(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "size", part.alias("part"))))
    start = F.struct(F.lit(0).cast("bigint").alias("left"), F.array().cast("array<boolean>").alias("more"))

    def carry(state: Column, row: Column) -> Column:
        left = state["left"] + row["part"]
        more = 2 * left >= row["size"]
        return F.struct((left - F.when(more, row["size"]).otherwise(0)).alias("left"), F.concat(state["more"], F.array(more)).alias("more"))

    parts = taken.where(part > 0).groupBy("source").agg(rows.alias("rows")).withColumn("more", F.aggregate("rows", start, carry)["more"])
    parts = parts.select(F.col("source").alias("__source"), F.explode(F.arrays_zip("rows", "more")).alias("row")).where("row.more")
    rounded = parts.select("__source", F.col("row.rows.doc_id").alias("__doc_id"), F.lit(1).alias("__more"))
    same = F.col("source").eqNullSafe(F.col("__source")) & F.col("doc_id").eqNullSafe(F.col("__doc_id"))
    copies = F.floor(F.col("taken") / F.col("size")) + F.coalesce("__more", F.lit(0))
    return taken.join(rounded, same, "left").select(*taken.columns, copies.cast("int").alias("copies"))


def draw_mix(docs: DataFrame, shard_words: int = 50_000, max_shards: int = 4096, seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, with their own columns.

    Each appears in whole copies: one that is wanted twice appears twice, and
    one that is not wanted is left out, as are null and empty texts. The copies
    of each source add up to its target, as near as whole documents come to it.
    An empty table stays empty.

    In the seeded order of a shard, documents up to some place get one copy more
    than those after it. Those places are all that documents have to meet.
    """
    order, spread = (lambda key, k=k: F.xxhash64(key, F.lit(seed + k)) for k in (0, 1))

    def cuts() -> DataFrame:
        sizes = mix_sources(docs, shard_words=shard_words, max_shards=max_shards, seed=seed, doc_id=doc_id, text=text, source=source, **options)
        taken = sizes.where("size > 0").groupBy("source", "doc_id").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("source_size").alias("source_size"))
        shards = F.least(F.lit(max_shards), F.ceil(F.col("source_size") / shard_words) + 1)
        placed = whole_copies(stored(taken, "mix-taken")).select("source", "copies", shards.alias("shards"), order("doc_id").alias("order"), spread("doc_id").alias("spread"))
        most = F.max(F.struct("copies", "order"))
        return placed.groupBy("source", "shards", F.pmod("spread", "shards").alias("shard")).agg(F.min("copies").alias("fewest"), most.alias("most"))

    found = settled(cuts, "mix-cuts").select(*(F.col(c).alias(f"__{c}") for c in ("source", "shards", "shard", "fewest", "most")))
    sources = found.select("__source", "__shards").distinct()
    found = found.drop("__shards").withColumnRenamed("__source", "__of")
    if _is_small(found):
        sources, found = F.broadcast(sources), F.broadcast(found)
    key = F.col(doc_id).cast("bigint")
    full = docs.where(F.coalesce(F.col(text), F.lit("")).rlike(WORD))
    joined = full.join(sources, F.col(source).cast("string").eqNullSafe(F.col("__source")))
    joined = joined.join(found, F.col("__source").eqNullSafe(F.col("__of")) & (F.pmod(spread(key), "__shards") == F.col("__shard")))
    copies = F.when(order(key) <= F.col("__most.order"), F.col("__most.copies")).otherwise(F.col("__fewest"))
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` go into a mix of 150 % of the corpus."""
    return mix_sources(read_table(spark, folder, "documents"))
