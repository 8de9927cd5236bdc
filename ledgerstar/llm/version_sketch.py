"""How alike two versions of a text are, from invertible Bloom lookup tables.

A text is a set of digests of its paragraphs, long paragraphs being cut every
twenty words.  Each digest is added to one cell in each of three regions of a
table; a cell keeps a count and the exclusive-or of its digests.  Subtracting
the tables of two versions cancels all they share.  What is left is peeled:
a cell with a single digest gives it away, and taking that digest out of its
other cells lays open more.  If cells remain that can't be peeled, the table
was too small, and a larger one is made for that pair.

The fingerprint of a text is such a table of few cells, enough to recover a
good dozen changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.shared import stored

# Up to 20 words of a line.
PIECE = r"\S++(?:[^\S\n]++\S++){0,19}+"
REGIONS = 3
# Cells in each region of a fingerprint, enough to recover about 15 differing digests.
FINGERPRINT_CELLS = 8
ROUNDS = 5


def paragraph_digests(text: Column) -> Column:
    """The distinct 32-bit digests of a text's paragraph pieces."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.hash(piece)))


def _with_check(digest: Column) -> Column:
    """A digest and a check of it in one long, so that a sum of several shows as such."""
    return F.shiftleft(F.hash(digest, F.lit(17)).cast("long"), 32).bitwiseXOR(
        digest.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def _digest(mix: Column) -> Column:
    """The digest in a cell that holds just one."""
    return F.shiftright(F.shiftleft(mix, 32), 32).cast("int")


def _cell(digest: Column, region: int, width: Column) -> Column:
    return F.lit(region) * width + F.pmod(F.hash(digest, F.lit(region)), width)


def _counted(count: Column, mix: Column) -> Column:
    return F.struct(count.cast("int").alias("count"), mix.cast("long").alias("mix"))


def fingerprint(digests: Column) -> Column:
    """A small table of fixed size: count and exclusive-or of every cell."""
    def region_cells(region: int) -> Column:
        placed = F.transform(digests, lambda digest: F.struct(
            F.pmod(F.hash(digest, F.lit(region)), F.lit(FINGERPRINT_CELLS)).alias("cell"),
            _with_check(digest).alias("mix")))
        return F.transform(F.array(placed), lambda placed: F.transform(
            F.sequence(F.lit(0), F.lit(FINGERPRINT_CELLS - 1)), lambda cell: F.aggregate(
                F.filter(placed, lambda digest: digest["cell"] == cell), _counted(F.lit(0), F.lit(0)),
                lambda sums, digest: _counted(sums["count"] + 1, sums["mix"].bitwiseXOR(digest["mix"])))))[0]

    return F.concat(*[region_cells(region) for region in range(REGIONS)])


def fingerprint_text(cells: Column) -> Column:
    """A fingerprint in hexadecimal."""
    return F.concat_ws("", F.transform(cells, lambda cell: F.concat(
        F.lpad(F.hex(cell["count"]), 8, "0"), F.lpad(F.hex(cell["mix"]), 16, "0"))))


def _alone(cell: Column) -> Column:
    """Whether a cell of two subtracted tables holds just one digest."""
    return (F.abs(cell["count"]) == 1) & (_with_check(_digest(cell["mix"])) == cell["mix"])


def differences_of_fingerprints(left: Column, right: Column) -> Column:
    """The digests by which two fingerprints differ, with 1 for left and -1 for right.

    Null if the texts differ by more than fingerprints can tell.
    """
    size = REGIONS * FINGERPRINT_CELLS
    subtracted = F.zip_with(left, right, lambda a, b: _counted(a["count"] - b["count"], a["mix"].bitwiseXOR(b["mix"])))

    def take_one(state: Column, _: Column) -> Column:
        def without(one: Column) -> Column:
            digest = _digest(one["mix"])
            places = F.array(*[_cell(digest, region, F.lit(FINGERPRINT_CELLS)) for region in range(REGIONS)])
            cells = F.transform(F.array(places), lambda places: F.transform(state["cells"], lambda cell, at: F.when(
                F.array_contains(places, at), _counted(cell["count"] - one["count"], cell["mix"].bitwiseXOR(one["mix"])))
                .otherwise(cell)))[0]
            found = F.struct(digest.alias("digest"), one["count"].alias("side"))
            return F.struct(cells.alias("cells"), F.array_append(state["found"], found).alias("found"))

        # At most one element, so that what it holds is computed once.
        return F.coalesce(F.get(F.transform(F.slice(F.filter(state["cells"], _alone), 1, 1), without), F.lit(0)), state)

    def peeled(cells: Column) -> Column:
        # Every digest taken out empties a cell, so there are no more steps than cells.
        steps = F.slice(F.sequence(F.lit(1), F.lit(size)), F.lit(1), F.when(F.exists(cells, _alone), size).otherwise(0))
        start = F.struct(cells.alias("cells"),
                         F.expr("cast(array() as array<struct<digest:int,side:int>>)").alias("found"))
        return F.aggregate(steps, start, take_one, lambda end: F.when(
            F.forall(end["cells"], lambda cell: (cell["count"] == 0) & (cell["mix"] == 0)), end["found"]))

    return F.transform(F.array(subtracted), peeled)[0]


def _peel(cells: DataFrame) -> DataFrame:
    """One round: take every digest that stands alone in a cell out of all its cells.

    Recovered digests stay as rows with negative cells.  A digest may stand
    alone in several cells, so its removals are made distinct before they are
    added up.
    """
    digest = _digest(F.col("mix"))
    alone = (F.col("cell") >= 0) & (F.abs("count") == 1) & (_with_check(digest) == F.col("mix"))
    itself = F.struct("cell", F.lit(None).cast("int").alias("taken"), "count", "mix")
    removals = [F.struct(_cell(digest, region, F.col("width")).cast("long").alias("cell"),
                         digest.alias("taken"), (-F.col("count")).alias("count"), "mix")
                for region in range(REGIONS)]
    found = F.struct((digest.cast("long") - (1 << 32)).alias("cell"), digest.alias("taken"), "count", "mix")
    return (cells.select("pair", "width", F.inline(F.when(alone, F.array(itself, *removals, found))
                                                   .otherwise(F.array(itself))))
            .groupBy("pair", "width", "cell", "taken").agg(F.min("count").alias("count"), F.min("mix").alias("mix"))
            .groupBy("pair", "width", "cell").agg(F.sum("count").alias("count"), F.bit_xor("mix").alias("mix"))
            .where("cell < 0 OR count != 0 OR mix != 0"))


def _signed(side: str, sign: int) -> Column:
    return F.transform(side, lambda digest: F.struct(digest.alias("d"), F.lit(sign).alias("n")))


def differing_digests(pairs: DataFrame) -> DataFrame:
    """(pair, only_left, only_right): the digests that two versions do not share.

    ``pairs`` has a unique ``pair`` and the arrays ``left`` and ``right`` of
    distinct digests.  The first tables have twice as many cells as both versions
    have digests, enough for nearly any pair; those that can't be peeled are
    tried again with three times the cells.
    """
    done, growth = None, 2
    # Cells take far more room than the digests they come from, so small partitions aren't merged.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        width = F.floor((F.size("left") + F.size("right")) * F.lit(growth) / REGIONS).cast("int") + 2
        signed = F.concat(_signed("left", 1), _signed("right", -1))
        digests = (pairs.repartition(parts, "pair").select("pair", width.alias("width"), F.explode(signed).alias("s"))
                   .select("pair", "width", "s.*"))
        places = F.array(*[_cell(F.col("d"), region, F.col("width")).cast("long") for region in range(REGIONS)])
        cells = (digests.select("pair", "width", F.explode(places).alias("cell"),
                                F.col("n").cast("long").alias("count"), _with_check(F.col("d")).alias("mix"))
                 .groupBy("pair", "width", "cell")
                 .agg(F.sum("count").alias("count"), F.bit_xor("mix").alias("mix"))
                 .where("count != 0 OR mix != 0"))
        for _ in range(ROUNDS):
            cells = _peel(cells)
        digest = _digest(F.col("mix"))
        result = stored(cells.groupBy("pair").agg(
            F.collect_list(F.when(F.expr("cell < 0 AND count > 0"), digest)).alias("only_left"),
            F.collect_list(F.when(F.expr("cell < 0 AND count < 0"), digest)).alias("only_right"),
            F.max(F.col("cell") >= 0).alias("stuck")), "differences")
        peeled = result.where(~F.col("stuck")).drop("stuck")
        done = peeled if done is None else done.unionByName(peeled)
        stuck = result.where("stuck").select("pair")
        if stuck.isEmpty():
            return done
        pairs, growth = pairs.join(stuck, "pair", "left_semi"), growth * 3


def _following(keys: DataFrame) -> DataFrame:
    """Each key's successor in descending order of id, the last one's being the first.

    Keys are sorted in ranges; only the first key of every range is looked at
    across ranges.
    """
    ranged = stored(keys.repartitionByRange(F.desc("id"), F.desc("key"))
                    .withColumn("part", F.spark_partition_id()), "ordered-keys")
    inside = Window.partitionBy("part").orderBy(F.desc("id"), F.desc("key"))
    firsts = ranged.groupBy("part").agg(F.max(F.struct("id", "key"))["key"].alias("first"))
    # One row per range.
    over_parts = Window.orderBy("part")
    everything = over_parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    across = firsts.select("part", F.coalesce(F.lead("first").over(over_parts),
                                              F.first("first").over(everything)).alias("across"))
    return (ranged.withColumn("next", F.lead("key").over(inside)).join(across, "part")
            .select("id", "key", "n_chars", F.coalesce("next", "across").alias("next")))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version edited with the next one's text.

    ``docs`` has doc_id and text, null texts count as empty.  The edited text
    has its last third replaced by as many first characters of the next
    document in descending order of doc_id.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and near_edited and
    near_next: the share of digests in common with the edited text and with
    the next document, 1 for two empty texts.  The shares come from the
    fingerprints returned, and for texts that differ by more than these can
    tell, from larger tables made for the pair.
    Rows alike in doc_id and text give one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.struct(F.xxhash64("doc_id", text).alias("k1"), F.xxhash64(F.lit(1), "doc_id", text).alias("k2"))
    # Both joins below read the same two columns, so Spark shuffles the texts once for both.
    texts = docs.select(key.alias("key"), text.alias("text"))
    keys = docs.select(F.col("doc_id").alias("id"), key.alias("key"), F.length(text).alias("n_chars"))
    distinct = _following(keys.distinct())
    if keys.count() > distinct.count():
        texts = texts.dropDuplicates(["key"])
    given = (texts.join(distinct.select(F.col("next").alias("key"), F.col("key").alias("to"), "id", "n_chars"), "key")
             .select(F.col("to").alias("key"), "id", F.col("n_chars"),
                     F.expr("substring(text, 1, n_chars div 3)").cast("string").alias("given"),
                     paragraph_digests(F.col("text")).alias("next")))
    edited = F.concat(F.expr("substring(text, 1, n_chars - n_chars div 3)"), F.col("given"))
    digests = texts.join(given, "key").withColumn("edited", edited).select(
        "key", F.col("id").alias("doc_id"), F.col("n_chars").cast("long"),
        F.sha2("edited", 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("edited"), "next")
    prints = digests.withColumns({f"{name}_print": fingerprint(F.col(name)) for name in ("own", "edited", "next")})
    versions = stored(prints.withColumns({
        f"told_{name}": F.array_size(differences_of_fingerprints(F.col("own_print"), F.col(f"{name}_print")))
        for name in ("edited", "next")}).drop("next_print"), "versions")
    pairs = versions.select(F.explode(F.array(*[
        F.struct(F.struct("key", F.lit(name).alias("other")).alias("pair"), F.col("own").alias("left"),
                 F.col(name).alias("right"), F.col(f"told_{name}").alias("told"))
        for name in ("edited", "next")])).alias("p")).select("p.*").where("told IS NULL").drop("told")
    apart = differing_digests(pairs).select(
        F.col("pair.key").alias("key"), F.col("pair.other").alias("other"),
        (F.size("only_left") + F.size("only_right")).alias("n"))
    apart = apart.groupBy("key").agg(*[F.sum(F.when(F.col("other") == name, F.col("n"))).alias(f"apart_{name}")
                                       for name in ("edited", "next")])

    def near(name: str) -> Column:
        both = F.size("own") + F.size(name)
        return F.when(both == 0, 1.0).otherwise(1 - F.coalesce(f"told_{name}", f"apart_{name}", F.lit(0)) / both)

    return versions.join(apart, "key", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("own_print")).alias("fingerprint"),
        fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"), near("next").alias("near_next"))
