"""Document fingerprints by order MinHash, which follow the edit distance of texts.

A text is read as short pieces, and k pieces in a row form a k-mer, numbered by its
earlier occurrences. The k-mers of minimal hash are selected, stay in text order, and
each is hashed with its successor. Two texts share such a tuple only where they
share both k-mers in this order, so moved passages count as edits too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import checkpointed
from tallyframe.llm.numbering import number_rows
from tallyframe.llm.words import bound

#: Pieces in a k-mer, k-mers in a fingerprint, and different k-mers of minimal hash from which these are selected.
K = 4
SELECTED = 64
CANDIDATES = 128
#: Pieces are what stands between blanks. Runs of more bytes, as in text without blanks, are read as
#: overlapping pieces instead, one from each character, so that an edit changes only those it touches.
LONG_PIECE = 64
OVERLAPPING = "(?s)(?=(.{1,8}))."
#: Stands for a missing id, so that its row takes part in joins.
NO_ID = -(1 << 63)


def _numbered(kmers: Column) -> Column:
    """Hashes of (k-mer, number of earlier occurrences), in the order of the k-mers."""
    placed = F.sort_array(F.transform(kmers, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))

    def runs(p: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda k: (k == 0) | (F.get(p, k - 1)["h"] != F.get(p, k)["h"]))
        return bound(starts, lambda first: F.transform(first, lambda k, j: F.slice(p, k + 1, F.coalesce(F.get(first, j + 1), F.size(p)) - k)))

    number = lambda run: F.transform(run, lambda x, before: F.struct(x["at"].alias("at"), F.xxhash64(x["h"], before).alias("h")))
    repeated = F.transform(F.sort_array(F.flatten(F.transform(bound(placed, runs), number))), lambda x: x["h"])
    return F.when(F.size(F.array_distinct(kmers)) == F.size(kmers), F.transform(kmers, lambda x: F.xxhash64(x, F.lit(0)))).otherwise(repeated)


def _minimal(hashes: Column, order: Column, count: int) -> Column:
    """The hashes up to the ``count``-th smallest of ``order``, where they stand."""
    top = F.coalesce(F.get(F.sort_array(order), F.lit(count - 1)), F.lit((1 << 63) - 1))
    return bound(top, lambda most: F.filter(hashes, lambda x: x <= most))


def signature(text: Column) -> Column:
    """Tuple hashes of a text's minimal k-mers in text order; one hash for an empty or NULL text."""
    words = F.split(F.coalesce(text, F.lit("")), " ")
    cut = lambda w: F.when(F.octet_length(w) <= LONG_PIECE, F.array(w)).otherwise(F.regexp_extract_all(w, F.lit(OVERLAPPING), F.lit(1)))
    pieces = bound(words, lambda all_: F.when(F.exists(all_, lambda w: F.octet_length(w) > LONG_PIECE), F.flatten(F.transform(all_, cut))).otherwise(all_))
    hashes = F.transform(pieces, lambda x: F.xxhash64(x))
    kmers = bound(hashes, lambda p: F.transform(p, lambda x, i: F.xxhash64(x, *[F.get(p, i + j) for j in range(1, K)])))
    candidates = bound(kmers, lambda k: _minimal(k, F.array_distinct(k), CANDIDATES))
    numbered = bound(candidates, _numbered)
    selected = bound(numbered, lambda n: _minimal(n, n, SELECTED))
    return bound(selected, lambda m: F.array_distinct(F.transform(m, lambda x, i: F.hash(x, F.get(m, i + 1)))))


def as_string(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each tuple."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two signatures, 0 to 1; two empty ones are alike."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def fingerprint_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited versions, and how alike these and neighbours are.

    The edited text has the last third (rounded down) of the characters replaced by as
    many from the start of the next document, or by all of it if it is shorter. The next document has the next
    smaller id; the one after the last is the first. Returns ``id``, ``n_chars``, ``edited_sha256`` (of the
    edited text), and the signatures ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``.

    A NULL text counts as empty and shares the fingerprint of the empty text. Repeated rows count as one
    document and repeat in the result; rows with one id and different texts follow each
    other by the hash of their texts; rows without an id come last.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    # The same three columns serve both joins below, so the texts are shuffled once.
    texts = docs.select(F.coalesce(docs[id].cast("long"), F.lit(NO_ID)).alias("key"), F.xxhash64(whole).alias("check"), whole.alias("text"))
    light = texts.groupBy("key", "check").agg(F.first(F.length("text")).alias("n"))
    numbered, count = number_rows(light, [F.desc("key"), F.col("check")])
    after = numbered.select(F.pmod(F.col("row") - 1, F.lit(max(count, 1))).alias("row"), F.col("key").alias("next_key"), F.col("check").alias("next_check"))
    links = numbered.join(after, "row").select("key", "check", "next_key", "next_check", F.floor(F.col("n") / 3).cast("int").alias("wanted"))
    heads = texts.join(links.select(F.col("next_key").alias("key"), F.col("next_check").alias("check"), F.col("key").alias("for_key"), F.col("check").alias("for_check"), "wanted"), ["key", "check"])
    heads = heads.select(F.col("for_key").alias("key"), F.col("for_check").alias("check"), F.expr("substring(text, 1, wanted)").alias("head"))
    heads = heads.groupBy("key", "check").agg(F.first("head").alias("head"))
    n = F.length("text")
    both = texts.join(heads, ["key", "check"]).select(
        "key", "check", n.cast("long").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")), "head").alias("edited"),
    )
    made = checkpointed(both.select(
        "key", "check", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        signature(F.col("text")).alias("fingerprint"), signature(F.col("edited")).alias("edited_fingerprint"),
    ))
    # Each document's fingerprint goes to the one before it.
    ahead = made.select(F.col("key").alias("next_key"), F.col("check").alias("next_check"), F.col("fingerprint").alias("next_fingerprint"))
    ahead = ahead.join(links.select("key", "check", "next_key", "next_check"), ["next_key", "next_check"])
    ahead = ahead.groupBy("key", "check").agg(F.first("next_fingerprint").alias("next_fingerprint"))
    return made.join(ahead, ["key", "check"]).select(
        F.when(F.col("key") != NO_ID, F.col("key")).alias(id), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"
    )
