"""Benchmark decontamination: find training text that holds passages of test items, and remove it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import broadcast_if_small, documents, stored
from skiffle.sources.tables import read_table

WINDOW = 10
#: Characters of words: digits, letters, and everything outside ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: F.Column) -> F.Column:
    """Lower-case words of a text; only A-Z are changed. Null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def _window_hashes(width: int) -> F.Column:
    """A hash for every run of ``width`` words of the column ``words``."""
    last = F.size("words") - (width - 1)
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, width)))


def item_windows(items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, width, hash, window_words``: the windows of each item; one of fewer words is a single window."""
    listed = items.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("words")).where("size(words) > 0")
    width = F.least(F.size("words"), F.lit(window))
    starts = listed.select("item_id", "words", width.alias("width"), F.explode(F.sequence(F.lit(1), F.size("words") - width + 1)).alias("at"))
    found = starts.select("item_id", "width", F.slice("words", F.col("at"), F.col("width")).alias("window_words"))
    return found.withColumn("hash", F.xxhash64("window_words")).distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key, start, width, hash`` of each place in ``docs`` (``key``, ``text``) where a window of ``items`` stands.

    The windows' hashes are sent to all tasks if there are few enough, and only
    hashes and positions leave the scan of the texts.  The texts with a hit are
    then read again and compared word by word.
    """
    known = stored(item_windows(items, window).select("width", "hash", "window_words").distinct(), "benchmark-windows")
    widths = sorted(row["width"] for row in known.select("width").distinct().collect())  # at most ``window`` numbers
    found = None
    for width in widths or [window]:
        hashes = docs.select("key", words(F.col("text")).alias("words")).select("key", _window_hashes(width).alias("hashes"))
        # the outer form, as for the other Spark adds a filter that works out all hashes once more
        places = hashes.select("key", F.posexplode_outer("hashes").alias("start", "hash"))
        same = places.join(broadcast_if_small(known.where(F.col("width") == width).select("hash").distinct()), "hash")
        same = same.select("key", (F.col("start") + 1).alias("start"), F.lit(width).alias("width"), "hash")
        found = same if found is None else found.unionByName(same)
    by_text = stored(found, "window-places").groupBy("key").agg(F.collect_set(F.struct("start", "width", "hash")).alias("places"))
    by_text = broadcast_if_small(stored(by_text, "texts-with-windows"))
    again = docs.join(by_text, "key").select("key", words(F.col("text")).alias("words"), "places")
    # the use outside the function keeps Spark from splitting the text again for every place
    read = F.when(F.size("words") > 0, F.transform("places", lambda x: x.withField("window_words", F.slice("words", x["start"], x["width"]))))
    compared = again.select("key", F.explode_outer(read).alias("place")).select("key", "place.*")
    return compared.join(broadcast_if_small(known), ["width", "hash", "window_words"], "left_semi").select("key", "start", "width", "hash")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, items, hit_words, contaminated`` for every row of ``docs``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  A word of a document is hit if it lies in any place where a
    window stands; ``hit_words`` lists the positions, from 1, and ``items`` the
    ids of the items as sorted strings.  Null and blank texts and items have no
    words.  Repeated rows are kept, repeated items count once, items without an
    id are matched but not listed, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    hits = stored(benchmark_hits(keyed, items, window), "benchmark-hits")
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "width")), lambda x: F.sequence(x["start"], x["start"] + x["width"] - 1)))
    by_key = hits.groupBy("key").agg(F.sort_array(F.array_distinct(covered)).alias("hit_words"))
    owners = item_windows(items, window).select("item_id", "width", "hash")
    listed = hits.select("key", "width", "hash").distinct().join(owners, ["width", "hash"]).groupBy("key")
    found = by_key.join(listed.agg(F.sort_array(F.collect_set("item_id")).alias("items")), "key", "left")
    separators = NOT_WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")  # capitals need not be changed to count words
    count = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), separators), ""))
    return (
        keyed.select("key", "doc_id", count.cast("long").alias("n_words"))
        .join(found, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
            F.col("hit_words").isNotNull().alias("contaminated"),
        )
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, remove: str = "documents", window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the documents (or, with ``remove="spans"``, the words) that repeat a window of ``items``.

    All columns are kept.  Removing spans takes each hit word together with the
    separators behind it.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    key = F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).cast("string").alias("text"))
    hits = stored(benchmark_hits(keyed.select("key", "text"), items, window), "benchmark-hits")
    if remove == "documents":
        found = stored(hits.select("key").distinct(), "texts-with-hits")
        return keyed.join(broadcast_if_small(found), "key", "left_anti").select("row.*")
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "width")), lambda x: F.sequence(x["start"], x["start"] + x["width"] - 1)))
    found = keyed.join(hits.groupBy("key").agg(F.array_distinct(covered).alias("hit_words")), "key", "left")
    pieces = F.regexp_extract_all("text", F.lit(f"({WORD}+(?:{NOT_WORD})?)"), F.lit(1))
    kept = F.filter(pieces, lambda x, at: ~F.array_contains("hit_words", at + 1))
    cleaned = F.concat(F.regexp_extract("text", f"^(?:{NOT_WORD})?", 0), F.array_join(kept, ""))
    whole = F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(cleaned)
    return found.select(*(whole.alias(x) if x == text_col else F.col("row")[x].alias(x) for x in docs.columns))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document the words that stand in passages of benchmark items, and a digest of these items' ids."""
    found = contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
