"""Near-duplicate lines removed by an exact set-similarity join, in DataFrame operations only.

A line is the set of its space-separated tokens. Tokens are ordered by rarity, and two
lines can be similar only if they share one of their first few tokens, at positions and
with sizes that still allow the overlap. Those pairs are verified on the lines' tokens,
and every line with a similar earlier line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.llm.staging import stage

LEAST_PERCENT = 80
#: Token counts are kept by hash in so many buckets, whatever the size of the input.
COUNT_BUCKETS = 262_144


def _tokens(line: Column) -> Column:
    return F.array_distinct(F.transform(F.array_remove(F.split(line, " "), ""), lambda token: F.xxhash64(token)))


def _lines(documents: DataFrame) -> DataFrame:
    split = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    with_tokens = documents.select("doc_id", split).where(F.trim("line") != "")
    return with_tokens.select("doc_id", "line_no", _tokens(F.col("line")).alias("tokens"))


def _bucket(token: Column) -> Column:
    return F.pmod(token, F.lit(COUNT_BUCKETS)).cast("int")


def _rarity(documents: DataFrame) -> Column:
    """For each bucket a number that grows with that of its tokens in all texts (0 to 126)."""
    tokens = F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " "))
    counted = (
        documents.select(tokens.alias("token"))
        .groupBy(_bucket(F.xxhash64("token")).alias("bucket"))
        .agg(F.least(F.lit(126), F.floor(4 * F.log2(F.count(F.lit(1)) + 1))).cast("int").alias("rank"))
    )
    ranks = ["0"] * COUNT_BUCKETS
    for bucket, rank in counted.collect():  # at most COUNT_BUCKETS rows
        ranks[bucket] = str(rank)
    return F.split(F.lit(",".join(ranks)), ",").cast("array<tinyint>")


def _bits() -> Column:
    """A bitmap with one bit for each token."""
    bit = lambda token: F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate("tokens", F.lit(0).cast("long"), lambda bits, token: bits.bitwiseOR(bit(token)))


def _overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """Shared tokens that two similar sets of these sizes have at least."""
    return F.ceil((size_a + size_b) * percent / (100 + percent))


def _still_similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The pairs that larger bitmaps of their lines don't rule out, so that few token lists are sent to be compared."""
    col, words = F.col, range(4)
    bit = lambda token: F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))
    word = lambda token: F.shiftright(token, 6).bitwiseAND(F.lit(3))
    bits = lambda k: F.aggregate(
        "tokens", F.lit(0).cast("long"), lambda x, token: F.when(word(token) == k, x.bitwiseOR(bit(token))).otherwise(x)
    )
    shapes = lines.select("line", F.struct(F.size("tokens").alias("size"), *[bits(k).alias(f"w{k}") for k in words]).alias("shape"))
    side = lambda name: shapes.select(col("line").alias(name), col("shape").alias(f"{name}_shape"))
    least = _overlap(col("late_shape.size"), col("early_shape.size"), percent)

    def only(x: str, y: str) -> Column:
        return sum(F.bit_count(col(f"{x}_shape.w{k}").bitwiseAND(F.bitwise_not(f"{y}_shape.w{k}"))) for k in words)

    return (
        pairs.join(side("late"), "late")
        .join(side("early"), "early")
        .where((only("late", "early") <= col("late_shape.size") - least) & (only("early", "late") <= col("early_shape.size") - least))
        .select("late", "early")
    )


def _similar_sets(sets: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Positions of the lines whose token set has a similar one that occurs earlier."""
    entries = sets.select("first.*", F.posexplode("first.prefix").alias("at", "token")).drop("prefix")
    a, b = entries.alias("a"), entries.alias("b")
    col = F.col
    later = F.struct("a.doc_id", "a.line_no") > F.struct("b.doc_id", "b.line_no")
    sizes = (col("a.size") * 100 >= col("b.size") * percent) & (col("b.size") * 100 >= col("a.size") * percent)
    # Tokens from the shared one on; nothing before it is shared when it is the first to be.
    left = F.least(col("a.size") - col("a.at"), col("b.size") - col("b.at"))
    least = _overlap(col("a.size"), col("b.size"), percent)
    # Each bit that only one line has stands for a token that only it has.
    only = lambda x, y: F.bit_count(col(f"{x}.bits").bitwiseAND(F.bitwise_not(f"{y}.bits")))
    bits = (only("a", "b") <= col("a.size") - least) & (only("b", "a") <= col("b.size") - least)
    pairs = (
        a.join(b, col("a.token") == col("b.token"))
        .where(later & sizes & (left >= least) & bits)
        .select(
            F.struct("a.doc_id", "a.line_no").alias("late"), F.struct("b.doc_id", "b.line_no").alias("early")
        )
        .distinct()
    )
    pairs = stage(pairs, "similar-lines")
    wanted = (
        pairs.select(F.explode(F.array("late", "early")).alias("line"))
        .groupBy("line.doc_id")
        .agg(F.collect_set("line.line_no").alias("line_nos"))
    )
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    found = stage(
        documents.select("doc_id", "text")
        .join(wanted, "doc_id")
        .select("doc_id", F.explode(F.filter(numbered, lambda x: F.array_contains("line_nos", x["line_no"]))).alias("at"))
        .select(F.struct("doc_id", "at.line_no").alias("line"), _tokens(F.col("at.line")).alias("tokens")),
        "compared-lines",
    )
    pairs = stage(_still_similar(pairs, found, percent), "compared-pairs")
    late = found.select(col("line").alias("late"), col("tokens").alias("late_tokens"))
    early = found.select(col("line").alias("early"), col("tokens").alias("early_tokens"))
    common = F.size(F.array_intersect("late_tokens", "early_tokens"))
    union = F.size("late_tokens") + F.size("early_tokens") - common
    return pairs.join(late, "late").join(early, "early").where(common * 100 >= union * percent).select("late.*").distinct()


def remove_similar_lines(
    documents: DataFrame, percent: int = LEAST_PERCENT, counted_as: str = "removed_lines"
) -> DataFrame:
    """``documents`` without each line that has a similar line before it, and with their number, ``counted_as``.

    Lines are ordered by ``doc_id`` and position. The shared tokens of similar lines
    are at least ``percent`` of all their tokens. Lines without tokens stay, null
    texts stay null, and ``n_chars``, if given, follows the text. ``doc_id`` should
    be unique: rows that share one are taken as copies of one document, and rows
    without one are left alone. An earlier column named ``counted_as`` is replaced.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    lines = _lines(known)
    ranks = _rarity(known)
    # The rank above the token's hash: ascending order is by rarity, and the same for all lines.
    ranked = F.transform(
        "tokens",
        lambda token: F.shiftleft(F.get(ranks, _bucket(token)).cast("long"), 56).bitwiseOR(token.bitwiseAND(F.lit((1 << 56) - 1))),
    )
    size = F.col("size")
    meets = F.slice("ordered", 1, (size - F.ceil(size * percent / 100) + 1).cast("int"))
    ordered = lines.select(
        "doc_id", "line_no", F.size("tokens").alias("size"), F.sort_array(ranked).alias("ordered"), _bits().alias("bits")
    )
    named = stage(
        ordered.select(
            "doc_id",
            "line_no",
            F.xxhash64("ordered").alias("name"),
            "size",
            F.transform(meets, lambda token: F.hash(token)).alias("prefix"),
            "bits",
        ),
        "line-tokens",
    )
    sets = stage(
        named.groupBy("name").agg(F.min(F.struct("doc_id", "line_no", "size", "prefix", "bits")).alias("first")), "line-sets"
    )
    repeated = (
        named.select("name", "doc_id", "line_no")
        .join(sets.select("name", F.struct("first.doc_id", "first.line_no").alias("first")), "name")
        .where(F.struct("doc_id", "line_no") != F.col("first"))
        .select("doc_id", "line_no")
    )
    gone = stage(
        repeated.unionByName(_similar_sets(sets, known, percent))
        .groupBy(F.col("doc_id").alias("gone_id"))
        .agg(F.collect_set("line_no").alias("gone")),
        "repeated-lines",
    )
    changed = F.col("g.gone").isNotNull()
    rest = F.array_join(F.filter(F.split("d.text", "\n"), lambda line, i: ~F.array_contains("g.gone", i)), "\n")
    replaced = {"text": F.when(changed, rest).otherwise(F.col("d.text"))}
    if "n_chars" in documents.columns:
        replaced["n_chars"] = F.when(changed, F.length(rest).cast("long")).otherwise(F.col("d.n_chars"))
    columns = [replaced.get(c, F.col(f"d.`{c}`")).alias(c) for c in documents.columns if c != counted_as]
    removed = F.coalesce(F.size("g.gone"), F.lit(0)).cast("long").alias(counted_as)
    return documents.alias("d").join(gone.alias("g"), F.col("d.doc_id") == F.col("g.gone_id"), "left").select(*columns, removed)


def documents_with_new_lines(documents: DataFrame) -> DataFrame:
    """Documents without their repeated lines, with the columns they had; those left without any text go."""
    count = "removed_lines"
    while count in documents.columns:
        count += "_"
    cleaned = remove_similar_lines(documents, counted_as=count)
    emptied = (F.col(count) > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*documents.columns)


def line_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier line resembles."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_similar_lines(documents).select("doc_id", "removed_lines", "text")
