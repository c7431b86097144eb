"""Removes lines that many places of the corpus share, also when they differ by a few edits.

Lines within ``k`` edits are found by segments: a line is cut into ``k + 1``
segments, of which at least one survives ``k`` edits unchanged. Every distinct
line posts its segments under its length; lines of the same or up to ``k``
greater length probe with the few substrings that could still line up with a
segment. Pairs that meet are verified with a banded bit-parallel edit distance.

Everything runs as DataFrame expressions. Equal lines are one row before
anything is joined, and text is read again only for lines that met another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table, stored

EDITS = 1
MIN_COPIES = 6    # places that must share a line before its repeats go
MIN_CHARS = 24    # shorter lines are only compared for equality

PIECES = 8        # of a line, compared in place before lines that meet are paired

_LINE = ["line_a", "line_b"]   # two independent hashes stand for a line's text
_PLACE = ["id", "text_hash", "position"]


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """First character (from 1) and size of segment ``i`` (from 0) of a line of this length."""
    parts = edits + 1
    short = (length - F.pmod(length, F.lit(parts))) / parts
    short = short.cast("int")
    longer = F.pmod(length, F.lit(parts))  # this many last segments are one longer
    before = F.greatest(F.lit(0), F.lit(i) - (F.lit(parts) - longer))
    return F.lit(i) * short + before + 1, short + F.when(F.lit(i) >= F.lit(parts) - longer, 1).otherwise(0)


def _posting(line: Column, length: Column, i: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(i), F.substring(line, start, size))


def _look(line: Column, length: Column, shift: int) -> Column:
    """Eight bits of the hash of each of a line's pieces, cut for a line of ``length`` at ``shift``."""
    out = F.lit(0).cast("long")
    for j in range(PIECES):
        start = F.floor(length * j / PIECES).cast("int")
        size = F.floor(length * (j + 1) / PIECES).cast("int") - start
        bits = F.xxhash64(F.substring(line, start + 1 + shift, size)).bitwiseAND(F.lit(255))
        out = out.bitwiseOR(F.shiftleft(bits, 8 * j))
    return out


def _with_keys(lines: DataFrame, edits: int) -> DataFrame:
    """Adds ``keys`` to rows with a ``line`` and its ``size``.

    ``postings`` has a key for each segment. ``probes`` has the keys of all
    substrings that can match a segment of a line shorter by 0 to ``edits``
    characters, each with looks at the places where that line's pieces could
    stand. The steps are columns that later ones use more than once, so Spark
    computes each only once a row.
    """
    line, size, own = F.col("line"), F.col("size"), lines.columns
    looks, shifts = {"look": _look(line, size, 0)}, {}
    for less in range(edits + 1):
        back = (edits - less) // 2   # as many insertions can be made up for by deletions
        shifts[less] = range(-back, less + back + 1)
        looks.update({f"look_{less}_{s + back}": _look(line, size - less, s) for s in shifts[less] if less or s})
    looks["look_0_" + str(edits // 2)] = looks["look"]

    postings = [_posting(line, size, i, *_segment(size, i, edits)) for i in range(edits + 1)]
    probes = []
    for less in range(edits + 1):
        length = size - less
        names = [f"look_{less}_{n}" for n in range(len(shifts[less]))]
        names += names[:1] * (edits + 1 - len(names))
        for i in range(edits + 1):
            start, width = _segment(length, i, edits)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                probes.append(F.struct(_posting(line, length, i, start + shift, width).alias("key"),
                                       *[F.col(x).alias(f"look{n}") for n, x in enumerate(names)]))
    keys = F.struct("look", F.array(*postings).alias("postings"), F.array(*probes).alias("probes"))
    return lines.select("*", *[x.alias(n) for n, x in looks.items()]).select(*own, keys.alias("keys"))


def _enough_in_place(look: Column, others: list[Column], edits: int) -> Column:
    """Whether all but ``edits`` of a line's pieces stand in the other. True for every pair within ``edits``."""
    missing = F.lit(-1).cast("long")
    for other in others:
        x = look.bitwiseXOR(other)
        for shift, mask in ((4, 0x0F), (2, 0x03), (1, 0x01)):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(int(f"{mask:02x}" * 8, 16)))
        missing = missing.bitwiseAND(x)
    return F.bit_count(missing) <= edits


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two arrays of characters are ``edits`` insertions, deletions or replacements apart at most.

    Keeps one bit vector per number of edits with a bit per diagonal of the
    band: a set bit means that the prefixes on this diagonal can be made equal
    with so many edits. Each character of ``b`` moves all diagonals at once. The arrays must be stored columns: an
    expression inside a lambda is computed again at every step.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    names = [f"e{e}" for e in range(edits + 1)]

    def reach(vectors: list[Column]) -> Column:
        """Adds deletions, which move one diagonal up for one more edit."""
        done = [vectors[0]]
        for v in vectors[1:]:
            fewer = done[-1]
            done.append(v.bitwiseOR(fewer).bitwiseOR(F.shiftleft(fewer, 1)).bitwiseAND(F.lit(full)))
        return F.struct(*[v.alias(n) for v, n in zip(done, names, strict=True)])

    def step(state: Column, j: Column) -> Column:
        match = F.lit(0)
        for d in range(width):
            at = j + (d - edits)
            same = (at >= 1) & F.coalesce(F.get(a, at - 1) == F.get(b, j - 1), F.lit(False))
            match = match.bitwiseOR(F.when(same, 1 << d).otherwise(0))
        old = [state[n] for n in names]
        new = [old[0].bitwiseAND(match)]
        for e in range(1, edits + 1):
            new.append(old[e].bitwiseAND(match).bitwiseOR(old[e - 1]).bitwiseOR(F.shiftright(old[e - 1], 1)))
        return reach(new)

    start = reach([F.lit(1 << edits), *[F.lit(0)] * edits])
    last = F.size(a) - F.size(b) + edits
    close = F.abs(F.size(a) - F.size(b)) <= edits
    run = F.aggregate(F.sequence(F.lit(1), F.size(b)), start, step,
                      lambda s: F.call_function("shiftright", s[names[-1]], last).bitwiseAND(F.lit(1)) == 1)
    return F.when(~close, F.lit(False)).when(F.size(b) == 0, F.lit(True)).otherwise(run)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that holds more than white space, with its place."""
    split = docs.select("id", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return (split.where(F.btrim("line", F.lit(" \t\v\f\r")) != "")
            .select(*_PLACE, "line", F.xxhash64("line").alias("line_a"),
                    F.xxhash64(F.lit(1), "line").alias("line_b")))


def _close_pairs(docs: DataFrame, distinct: DataFrame, edits: int) -> DataFrame:
    """Pairs of different lines within ``edits``, as places ``u`` and ``v`` of their first copies."""
    posted = distinct.select("place", "look", F.explode("postings").alias("key"))
    probing = distinct.select("place", F.explode("probes").alias("probe")).select("place", "probe.*")
    in_place = _enough_in_place(F.col("p.look"), [F.col(f"q.look{n}") for n in range(edits + 1)], edits)
    met = stored(posted.alias("p").join(probing.alias("q"), (F.col("p.key") == F.col("q.key"))
                                        & (F.col("p.place") != F.col("q.place")) & in_place)
                 .select(F.least("p.place", "q.place").alias("u"), F.greatest("p.place", "q.place").alias("v"))
                 .distinct(), "line-pairs")
    wanted = stored(met.select(F.explode(F.array("u", "v")).alias("place")).distinct()
                    .groupBy("place.id", "place.text_hash")
                    .agg(F.collect_set("place.position").alias("positions")), "wanted-lines")
    texts = (docs.alias("d").join(wanted.alias("w"), F.col("d.id").eqNullSafe(F.col("w.id"))
                                  & (F.col("d.text_hash") == F.col("w.text_hash")))
             .select("d.id", "d.text_hash", "positions", F.split("text", "\n").alias("parts"))
             .select("id", "text_hash", F.explode(F.transform("positions", lambda p: F.struct(
                 p.alias("position"), F.get("parts", p).alias("line")))).alias("at"))
             .select(F.struct("id", "text_hash", "at.position").alias("place"),
                     F.split("at.line", "").alias("characters")).dropDuplicates(["place"]))
    both = (met.join(texts.select(F.col("place").alias("u"), F.col("characters").alias("a")), "u")
            .join(texts.select(F.col("place").alias("v"), F.col("characters").alias("b")), "v"))
    return both.where(within_edits(F.col("a"), F.col("b"), edits)).select("u", "v")


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_copies: int = MIN_COPIES,
                        min_chars: int = MIN_CHARS, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` without the later copies of lines found in ``min_copies`` places or more.

    Copies of a line are its equals and, from ``min_chars`` characters on, the
    lines within ``edits`` of it. The first copy, by id and then position,
    stays. ``n_lines`` and ``n_removed`` are added; columns of ``docs`` under
    these names are replaced. Lines of white space always stay. A null text
    stays null. Rows repeated with equal id and text count as one document;
    rows without an id come first.
    """
    rest = [c for c in docs.columns if c not in (id_column, text_column, "n_lines", "n_removed")]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"),
                       F.struct(*[F.col(f"`{c}`") for c in rest] or [F.lit(None).alias("none")]).alias("rest"))
    texts = rows.select("id", "text", "text_hash")
    lines = _lines(texts)

    # Counting the keys, too, keeps Spark from computing them inside the aggregate, where it is slow.
    keyed = _with_keys(lines.withColumn("size", F.char_length("line")), edits)
    distinct = stored(keyed.groupBy(*_LINE).agg(F.min(F.struct(*_PLACE)).alias("place"), F.count("*").alias("copies"),
                                                F.first("keys").alias("keys"), F.count("keys").alias("keyed"),
                                                F.first("size").alias("size"))
                      .select(*_LINE, "copies", "place", F.when(F.col("size") >= min_chars, F.col("keys")).alias("keys"))
                      .select(*_LINE, "copies", "place", "keys.*"), "distinct-lines")

    pairs = stored(_close_pairs(texts, distinct, edits), "close-lines")
    known = distinct.select("place", "copies")
    sides = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    others = (sides.join(known.select(F.col("place").alias("v"), "copies"), "v").groupBy(F.col("u").alias("place"))
              .agg(F.sum("copies").alias("more"), F.min("v").alias("earliest")))
    frequent = (distinct.join(others, "place", "left")
                .where(F.col("copies") + F.coalesce("more", F.lit(0)) >= min_copies)
                .select(*_LINE, F.least("place", "earliest").alias("stays")))
    removed = (lines.drop("line").join(stored(frequent, "frequent-lines"), _LINE)
               .where(F.struct(*_PLACE) != F.col("stays")).groupBy("id", "text_hash")
               .agg(F.collect_set("position").alias("removed")))

    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("removed"))
    return (rows.alias("d").join(removed.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id"))
                                 & (F.col("d.text_hash") == F.col("r.text_hash")), "left")
            .select("d.*", "removed", F.split("text", "\n").alias("parts"))
            .select(F.col("id").alias(id_column),
                    F.when(F.col("removed").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "\n")).alias(text_column),
                    *[F.col("rest").getField(c).alias(c) for c in rest],
                    F.coalesce(F.size("parts"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the repeats of any line, and how many lines went."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_copies=2)
