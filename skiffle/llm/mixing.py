"""Mixing documents to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.llm.frames import broadcast_if_small, documents, stored

LEVELS = ("domain", "lang", "source")
#: Documents in one range of a leaf's random order, on average.
RANGE_ROWS = 2_000

#: Target weights of the stored documents; siblings that are not named weigh 1.
WEIGHTS = {"domain": {"crawl": 0.4, "curated": 0.6}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, "source": {}}


def _share(nodes: DataFrame, parent: list[str], budget: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, up to their ``supply``.

    What a child cannot fill goes to its siblings by their weights.  With the
    children in order of supply per weight, the rate at which the others fill
    is the largest of the rates found by leaving out more and more of them.
    """
    order = Window.partitionBy(*parent).orderBy(F.try_divide("supply", "weight").asc_nulls_last(), "node")
    before = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rates = nodes.withColumn("rate", F.try_divide(F.col(budget) - before, rest))
    rate = F.coalesce(F.max("rate").over(Window.partitionBy(*parent)), F.lit(0.0))
    return rates.withColumn("budget", F.least(F.col("supply"), F.col("weight") * rate)).drop("rate")


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` to the leaves (``domain, lang, source, tokens``): the tokens to take from each.

    The whole budget is ``budget_share`` of all tokens.  A leaf supplies its
    tokens ``max_epochs`` times at most, a node what its leaves supply.  A
    shortage is made up by siblings first, and by their parent's siblings only
    when all of them are used up.
    """
    nodes = leaves
    for level in LEVELS:
        named = F.create_map(*(F.lit(x) for pair in weights.get(level, {}).items() for x in pair)) if weights.get(level) else None
        weight = F.coalesce(named[F.col(level)], F.lit(1.0)) if named is not None else F.lit(1.0)
        nodes = nodes.withColumn(f"weight_{level}", weight.cast("double"))
    weighted = F.least(*(F.col(f"weight_{x}") for x in LEVELS)) > 0
    nodes = nodes.withColumn("supply", F.when(weighted, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0))
    shared = nodes.agg((F.sum("tokens") * budget_share).alias("parent_budget"))
    for depth, level in enumerate(LEVELS):
        parent, own = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        level_nodes = nodes.groupBy(*own).agg(F.sum("supply").alias("supply"), F.first(f"weight_{level}").alias("weight"))
        level_nodes = level_nodes.withColumn("node", F.col(level))
        # the root's budget is a single row
        with_budget = level_nodes.join(shared, parent) if parent else level_nodes.crossJoin(F.broadcast(shared))
        filled = _share(with_budget, parent or [F.lit(0)], "parent_budget")
        shared = filled.select(*own, F.col("budget").alias("parent_budget"))
    return leaves.join(shared.withColumnRenamed("parent_budget", "budget"), list(LEVELS))


def _order(seed: int, epoch: F.Column) -> F.Column:
    """A document's place in the random order of an epoch, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("key")), 2)


def _partial_epochs(sized: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Add to the leaves ``last``: the place in the order up to which the documents of the last, partial epoch fit."""
    budgets = budgets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(0)).cast("int"))
    budgets = budgets.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    budgets = budgets.withColumn("ranges", F.ceil(F.col("rows") / RANGE_ROWS))
    budgets = stored(budgets, "leaf-budgets")
    leaves = broadcast_if_small(budgets)
    placed = sized.join(leaves.select(*LEVELS, "epochs", "rest", "ranges"), list(LEVELS)).withColumn("place", _order(seed, F.col("epochs")))
    placed = placed.withColumn("range", F.shiftright(F.shiftright("place", 31) * F.col("ranges"), 31))
    totals = placed.groupBy(*LEVELS, "range").agg(F.sum("n_tokens").alias("range_tokens"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = totals.withColumn("upto", F.sum("range_tokens").over(upto))
    # the one range of each leaf in which the budget runs out
    crossing = filled.where("upto > rest and upto - range_tokens <= rest")
    crossing = crossing.select(*LEVELS, "range", (F.col("upto") - F.col("range_tokens")).alias("before"))
    crossing = broadcast_if_small(stored(crossing, "crossing-ranges"))
    inside = Window.partitionBy(*LEVELS).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = placed.join(crossing, [*LEVELS, "range"]).withColumn("upto", F.col("before") + F.sum("n_tokens").over(inside))
    last = near.groupBy(*LEVELS).agg(
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))), F.min("place") - 1).alias("last")
    )
    return budgets.join(last, list(LEVELS), "left").select(*LEVELS, "epochs", F.coalesce("last", F.lit(-1)).alias("last"))


def mix_documents(
    docs: DataFrame,
    domain: F.Column,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` taken to meet ``weights``, with all their columns in ``row``.

    Also gives ``domain, lang, source``, the ``epoch`` (from 0) and
    ``n_tokens``, the words of the text.  A leaf's budget is filled by whole
    epochs and then by the beginning of one more, in a random order that
    ``seed`` fixes.  A document that would exceed the budget ends it.  Nulls in
    the tree's columns count as an empty name, null and blank texts have no
    words and are in every epoch that reaches them; equal rows are taken
    together.
    """
    words = F.size(F.filter(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), lambda x: x != ""))
    names = [F.coalesce(x.cast("string"), F.lit("")).alias(name) for x, name in zip((domain, F.col("lang"), F.col("source")), LEVELS, strict=True)]
    key = F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string")).alias("key")
    sized = stored(docs.select(*names, key, words.cast("long").alias("n_tokens")), "document-sizes")
    leaves = sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))
    budgets = leaf_budgets(leaves, weights, budget_share, max_epochs)
    taken = broadcast_if_small(stored(_partial_epochs(sized, budgets, seed), "leaf-epochs"))
    rows = docs.select(F.struct("*").alias("row"), *names, key, words.cast("long").alias("n_tokens"))
    times = F.col("epochs") + (_order(seed, F.col("epochs")) <= F.col("last")).cast("int")
    chosen = rows.join(taken, list(LEVELS)).withColumn("times", times).where("times > 0")
    return chosen.select("row", *LEVELS, F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"), "n_tokens")


def source_domain() -> F.Column:
    """The stored documents' domains: one source is a broad crawl, the others are curated."""
    return F.when(F.col("source") == "src0", "crawl").otherwise("curated")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents taken for a mix of half their tokens, each as often as it is taken."""
    mixed = mix_documents(documents(spark, tables_dir), source_domain(), budget_share=0.5)
    return mixed.select("row.doc_id", *LEVELS, "epoch", "n_tokens")
