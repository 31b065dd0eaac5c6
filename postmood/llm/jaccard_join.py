"""Similarity join of texts on the Jaccard similarity of their word shingles.

Two texts that are similar enough differ in a bounded number of shingles, so
if every text posts its first few shingles in one global order, similar texts
meet at a shared one (prefix filtering). With a few more shingles, they meet at
several, which rules out most other pairs. Any order will do for that, so most
similar texts are found by the lowest hashes, without counting all shingles.

Texts that begin with common shingles, such as those of large groups, are
compared in another order. It starts with the shingles that the fewest of them
have, so texts that aren't similar rarely meet, and where two meet tells how
many shingles they can still share (position filtering).

Some texts have too few uncommon shingles for that: mostly the members of
large groups of near copies. Comparing all of their pairs would grow with the
square of the group. Instead each such text is verified against one central
text, the pivot, and then described by its difference from the pivot. Texts
similar to the pivot are linked through it. A text that isn't can only be
similar to one with which it shares some of that difference, so the same join
runs again over the differences, which are short and rarely shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.components import components
from postmood.llm.staging import staged
from postmood.llm.words import NOT_SPACE, mix, window_hashes, words_of

#: Texts sharing a code up to which they are compared directly; most of their pairs are ruled out by where they share it.
DIRECT = 128
#: Texts with a first code up to which it is uncommon, so that all of their pairs are listed.
UNCOMMON = 16
#: Places to which the copies of a text are dealt.
PLACES = 16
#: Rows of ids or codes up to which they are sent to every task (16 bytes each).
SENT_ROWS = 500_000
#: The first prefixes are longer by one part in this many, and ask for as many more shared shingles.
LONGER = 4


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts connected by links of at least ``percent`` % Jaccard similarity.

    Returns (``id_col``, n_shingles, component_id), one row per distinct id and
    text: the number of distinct runs of ``width`` words (fewer words count as
    one run), and the smallest id reachable by links. Words are separated by
    ASCII white space, with A-Z lower-cased. A text without words, or null, has
    no shingles and no links. A null id takes part in no link and has a null
    component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    heads = staged(_shingle_sets(texts, width, percent), "shingle_heads")
    # Equal sets are one class; only its smallest id goes on.
    known = heads.where("id IS NOT NULL AND n > 0")
    # Copies of one text are dealt to several places, each with the row that they are joined with.
    first = known.groupBy("digest").agg(F.min("id").alias("b"), F.count("*").alias("copies")).where("copies > 1").select(
        "digest", "b", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))).alias("place"))
    copies = known.select(F.col("id").alias("a"), "digest", F.pmod(F.xxhash64("id"), F.lit(PLACES)).cast("int").alias("place"))
    twins = staged(copies.join(first, ["digest", "place"]).where("a != b").select("a", "b").distinct(), "equal_texts")

    # From here on copies are left out, or all of their codes would count as shared.
    single = known.join(_sent(twins.select("a")), F.col("id") == F.col("a"), "left_anti")
    firsts = staged(_shared_firsts(single), "shared_first_codes")
    active = staged(_active_texts(firsts, percent), "active_texts")
    pairs = staged(_uncommon_pairs(firsts, active, percent), "uncommon_pairs")
    usual = active.where("usual").select("id")
    compared = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(usual).distinct(), "compared_texts")
    sets = staged(_shingle_sets(texts.join(_sent(compared), "id", "left_semi").dropDuplicates(["id"]), width), "shingle_sets").select("id", "n", "codes")

    links = twins.unionByName(staged(_verified(pairs, sets, percent).where("linked").select("a", "b"), "similar_pairs"))
    # What is left are pairs of texts that both begin with common codes.
    records = sets.join(_sent(usual), "id", "left_semi").select(
        F.lit(-1).cast("long").alias("world"), "id", "n", F.col("n").alias("size"), F.lit(False).alias("near"), "codes",
        (_misses(percent) + 1).alias("most"))
    posts = staged(_first_posts(records), "shingle_posts")
    while True:
        pairs, hubs = _candidates(posts, percent)
        links = links.unionByName(staged(_verified(pairs, sets, percent).where("linked").select("a", "b"), "similar_pairs"))
        hubs = staged(_verified(hubs, sets, percent, differences=True), "pivot_pairs")
        links = links.unionByName(hubs.where("linked").select("a", "b"))
        # Where all texts are near the pivot, they are linked already.
        apart = hubs.where("NOT linked").select("b").distinct()
        if apart.isEmpty():
            break
        posts = staged(_difference_posts(hubs.join(apart, "b", "left_semi").select(
            F.col("b").alias("world"), F.col("a").alias("id"), "n", "b_n", F.col("linked").alias("near"), "codes"), percent), "difference_posts")

    found = components(links)
    return heads.select("id", "n").distinct().join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def _sent(keys: DataFrame) -> DataFrame:
    """A written table of ids or codes, marked for broadcast if it is short."""
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys


def _misses(percent: int, n: Column | None = None) -> Column:
    """Of n codes, how many a similar text may lack."""
    return F.floor((F.col("n") if n is None else n) * (100 - percent) / 100).cast("int")


def _shingle_sets(texts: DataFrame, width: int, percent: int | None = None) -> DataFrame:
    """Per text, its number of distinct shingles, a digest of the set and the sorted shingle codes.

    With ``percent``, only the first codes: if similar texts may lack m codes, the first m + m / LONGER + 1
    of both have more than m / LONGER in common.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words in words_of(batch.column(1), NOT_SPACE):
                sizes, digests, codes = [], [], []
                windows = window_hashes(words.hashes, width).view(np.int64)
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    if b - a >= width:
                        own = np.unique(windows[a:b - width + 1])
                    elif b > a:
                        own = mix(window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)).view(np.int64)
                    else:
                        own = np.zeros(0, dtype=np.int64)
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    misses = len(own) * (100 - (percent or 0)) // 100
                    codes.append(own[:misses + misses // LONGER + 1])
                offsets = np.cumsum([0, *map(len, codes)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(offsets, np.concatenate(codes))], ["id", "n", "digest", "codes"])
                row += len(sizes)

    return texts.mapInArrow(sets, "id long, n int, digest binary, codes array<long>")


def _shared_firsts(heads: DataFrame) -> DataFrame:
    """(id, n, code, common) for the first codes that several texts have."""
    posted = heads.select("id", "n", F.explode("codes").alias("code"))
    counts = posted.groupBy("code").count().where("count > 1").select("code", (F.col("count") > UNCOMMON).alias("common"))
    return posted.join(counts, "code").select("id", "n", "code", "common")


def _active_texts(firsts: DataFrame, percent: int) -> DataFrame:
    """Texts that share enough of their first codes to have a partner: as many as the smallest partner asks for.

    ``usual`` texts may share nothing but common codes with a partner.
    """
    needed = F.floor(_misses(percent, F.ceil(F.col("n") * percent / 100)) / LONGER)
    return firsts.groupBy("id").agg(F.min("n").alias("n"), F.count("*").alias("shared"), F.count_if("common").alias("common")).where(
        F.col("shared") > needed).select("id", "n", "common", (F.col("common") > needed).alias("usual"))


def _uncommon_pairs(firsts: DataFrame, active: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share enough first codes to be similar, unless both are ``usual``.

    Only uncommon codes are compared; all common ones of the text with fewer of them may be shared too.
    """
    posts = firsts.where("NOT common").select("id", "code").join(_sent(active), "id")
    side = lambda name: posts.select("code", F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("n", "common", "usual")])
    smaller, larger = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
    missing = F.floor(_misses(percent, smaller) / LONGER) - F.least("a_common", "b_common")
    return side("a").join(side("b"), "code").where("a > b AND NOT (a_usual AND b_usual)").where(smaller * 100 >= larger * percent).groupBy(
        "a", "b", missing.alias("missing")).count().where("count > missing").select("a", "b")


def _ranked(records: DataFrame) -> DataFrame:
    """Records with the codes that others of their world have too, rarest first, as ``shared`` instead of ``codes``.

    ``alone`` is the number of other codes, which rank before these; ``share``
    tells how central the record is: the part of its codes that are shared.
    """
    key = ["world", "id"]
    codes = records.select(*key, F.explode("codes").alias("code"))
    counts = staged(codes.groupBy("world", "code").count().where("count > 1"), "shared_codes")
    shared = codes.join(counts, ["world", "code"]).groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("count", "code"))).alias("shared"))
    return records.drop("codes").join(shared, key).withColumns({
        "alone": F.col("size") - F.size("shared"), "share": F.size("shared") / F.col("size")})


def _first_posts(records: DataFrame) -> DataFrame:
    """The codes under which each record looks for partners: its first ``most`` ones, rarest first.

    Two similar texts lack fewer of each other's codes than each of them posts, so they meet.
    """
    first = F.slice("shared", 1, F.greatest(F.lit(0), F.col("most") - F.col("alone")))
    return _ranked(records).select("world", "id", "near", "share", "n", "size", "alone", F.posexplode(first).alias("at", "code")).select(
        "world", "id", "near", "share", "code.code", "n", "size", (F.col("alone") + F.col("at")).alias("rank"), F.lit(False).alias("deep"))


def _apart(percent: int, n: Column) -> Column:
    """In how many codes two similar sets can differ, both directions counted, if they have ``n`` codes together."""
    return F.floor(n * (100 - percent) / (100 + percent)).cast("int")


def _difference_posts(records: DataFrame, percent: int) -> DataFrame:
    """The codes under which texts look for partners by their differences from a pivot.

    Similar texts are about as far from the pivot. So texts that have little in
    common with it look for each other, and so do the rest; those between are in
    both. By the triangle inequality of the Jaccard distance no pair is lost.
    """
    # Twice the number of codes that a text and the pivot have together; the Jaccard distance is 2 * size / both.
    records = records.withColumns({"size": F.size("codes"), "most": (_most_apart(percent) + 1).cast("int")})
    distance, both = F.col("size") * 400, (F.col("n") + F.col("b_n") + F.col("size")) * (100 - percent)
    # Remote codes are hashed again, so that they don't meet those of texts close to the pivot, which are in another order.
    remote = _first_posts(records.where(distance >= 3 * both)).withColumn("code", F.xxhash64("code"))
    return _close_posts(records.where(distance < 5 * both), percent).unionByName(remote)


def _most_apart(percent: int) -> Column:
    """In how many codes any similar set can differ from one of n codes, both directions counted."""
    return F.floor(F.col("n") * (100 - percent) / percent)


def _close_posts(records: DataFrame, percent: int) -> DataFrame:
    """Posts of texts that have much in common with the pivot.

    Each text's codes are ranked by how many differences have them, rarest
    first. If two texts are similar, their differences differ in few codes, so
    they share a known number, and the first shared one is early in both
    rankings. A text that isn't linked with the pivot has many differences. So
    its partners, near or far, find it within the first half of their codes or
    so (the rest is ``deep``); only towards near ones it has to look further
    itself.
    """
    # A partner far from the pivot has at least one difference more than similar sets of both sizes can have.
    longer = F.greatest(F.lit(0), F.ceil((F.col("n") - F.col("b_n")) * (100 - percent) / (100 + percent)))
    ranked = _ranked(records).withColumn("half", (F.floor((F.col("size") - 1 + longer) / 2) + 1).cast("int"))
    posts = ranked.select("world", "id", "near", "share", "n", "size", "alone", "half", "most", F.posexplode("shared").alias("at", "code")).withColumn(
        "rank", F.col("alone") + F.col("at")).where(F.col("rank") < F.when(F.col("near"), F.col("half")).otherwise(F.col("most")))
    return posts.select("world", "id", "near", "share", "code.code", "n", "size", "rank", (F.col("rank") >= F.col("half")).alias("deep"))


def _candidates(posts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) from short lists of a code, and (member, pivot) pairs from long ones.

    Records near their pivot are linked through it already, so lists of only such records are left out.
    Deep codes are there for near records only.
    """
    near, far = F.count(F.when(F.col("near"), 1)), F.count(F.when(~F.col("near") & ~F.col("deep"), 1))
    lists = posts.groupBy("world", "code").agg(
        F.count("*").alias("all"), near.alias("near_ones"), far.alias("far_ones"),
        F.max(F.struct("share", (-F.col("id")).alias("id"))).alias("centre")).withColumn(
        "count", F.when(F.col("near_ones") > 0, F.col("all")).otherwise(F.col("far_ones"))).where("count > 1 AND near_ones < all")
    posts = posts.join(lists.where("near_ones = 0").select("world", "code", F.lit(True).alias("only_far")), ["world", "code"], "left").where(
        "NOT deep OR only_far IS NULL")
    short = posts.join(lists.where(F.col("count") <= DIRECT).select("world", "code"), ["world", "code"], "left_semi")
    side = lambda name: short.select("world", "code", *[F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in ("id", "near", "n", "size", "rank")])
    shared = F.ceil((F.col("a_size") + F.col("b_size") - _apart(percent, F.col("a_n") + F.col("b_n"))) / 2)
    early = (F.col("a_rank") + shared <= F.col("a_size")) & (F.col("b_rank") + shared <= F.col("b_size"))
    pairs = side("a").join(side("b"), ["world", "code"]).where("a > b AND NOT (a_near AND b_near)").where(early).select("a", "b").distinct()
    hubs = posts.join(lists.where(F.col("count") > DIRECT).select("world", "code", (-F.col("centre.id")).alias("b")), ["world", "code"])
    return pairs, hubs.where("id != b").select(F.col("id").alias("a"), "b").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, differences: bool = False) -> DataFrame:
    """Pairs with ``linked``, from their full sets; with ``differences``, also how a's set differs from b's."""
    pairs = staged(pairs, "candidate_pairs")
    send = F.broadcast if pairs.count() <= SENT_ROWS else lambda keys: keys
    a, b = sets.select(F.col("id").alias("a"), "n", F.col("codes").alias("a_codes")), sets.select(
        F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("codes").alias("b_codes"))
    # If few pairs are left, only the sets that they name are shuffled.
    both = send(pairs).join(a, "a").join(b.join(send(pairs.select("b").distinct()), "b", "left_semi"), "b").withColumn(
        "same", F.size(F.array_intersect("a_codes", "b_codes")))
    linked = (F.col("same") * 100 >= percent * (F.col("n") + F.col("b_n") - F.col("same"))).alias("linked")
    if not differences:
        return both.select("a", "b", linked)
    lacking = F.transform(F.array_except("b_codes", "a_codes"), lambda code: F.bitwise_not(code))
    return both.select("a", "b", "n", "b_n", linked, F.concat(F.array_except("a_codes", "b_codes"), lacking).alias("codes"))
