"""Finding benchmark questions in documents, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units become typed
placeholders, so "Ann ran 5 km" and "Bob ran 7 miles" look alike.  Windows of
template words are hashed and joined with the benchmark's.  What the
placeholders stood for is then compared: a copied question maps each of its
names and units to one in the document, a chance likeness of templates does not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerstar.llm.shared import stored

NUMBER, NAME, UNIT, WORD = 3, 2, 1, 0
ENDS, PARTED, SPELT, JOINT, FACTS = 4, 8, 16, 32, 63
END = ENDS | PARTED
NUMERIC = re.compile(r"[-+$€£]?\d[\d.,:/%]*(st|nd|rd|th)?")
# Units of measure and currency that stand for one another in re-parameterised questions.
UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
g kg mg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years dollar dollars euro euros cent cents celsius fahrenheit
""".split())
NUMBER_WORDS = frozenset("""
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion trillion
""".split())
# A number joined to its unit, as in 5km, 30-minute and three-day.
JOINED = re.compile(rf"""(\W*(?:[\d.,]*\d(?=-?[a-z])|(?:{"|".join(NUMBER_WORDS)})(?=-)))
                    -?((?:{"|".join(UNITS)})\b.*)""", re.I | re.S | re.X)
OUTER = ".,;:!?\"'()[]{}«»“”‘’…"
WINDOWS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 1 << 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TemplateWords(dict):
    """Remembers for each word its hash with facts about it in the lowest six bits.

    Bits 0 and 1 hold the kind of slot.  The others tell whether a sentence
    ends after the word (ENDS), punctuation parts it from the next (PARTED), it
    is a number in letters (SPELT), or a number joined to its unit (JOINT).  At
    most ``max_words`` words are kept.  The empty word stands for the end of a
    text.
    """

    def __init__(self, max_words: int = 500_000):
        super().__init__({"": END})
        self._max_words = max_words

    def __missing__(self, word: str) -> int:
        bare = word.strip(OUTER)
        if bare.isalpha() and bare.islower() and bare not in UNITS and bare not in NUMBER_WORDS:
            kind = WORD
        elif NUMBER_WORDS.issuperset(bare.lower().split("-")):
            kind = NUMBER | SPELT
        elif NUMERIC.fullmatch(bare):
            kind = NUMBER
        elif bare.lower() in UNITS:
            kind = UNIT
        else:
            kind = NAME if bare[:1].isupper() and not bare.isupper() else WORD
        code = xxh64_intdigest(bare.lower().encode("utf-8", "replace")) & ~FACTS | kind
        if word.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":"):
            code |= ENDS
        if word[-1:] in OUTER:
            code |= PARTED
        if not bare.isalpha() and JOINED.fullmatch(word):
            code |= JOINT
        if len(self) < self._max_words and len(word) < 64:
            self[word] = code
        return code


def template_words(text: str, memo: TemplateWords) -> tuple[list[str], np.ndarray]:
    """The words of ``text`` with numbers parted from their units, and an empty one; and what ``memo`` holds on each."""
    words = [*text.split(), ""]
    codes = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
    joint = np.flatnonzero(codes & np.uint64(JOINT))
    if len(joint):
        for i in joint[::-1].tolist():
            words[i:i + 1] = JOINED.fullmatch(words[i]).groups()
        codes = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
    return words, codes


def template_windows(codes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """All windows of ``size`` template words: first word, position, hash, and the words in its slots.

    ``codes`` are those of one or more texts, each with its end.
    A capital makes a word a name inside a sentence.  At the start of one it
    may be either, so windows are given in both forms.  Names in a row are one
    slot, as are the words of one number; a window may begin at any of them.
    Positions count such a row once, so that they advance alike whatever the
    length of a name.  Windows of slots alone are told apart by their values.
    The last result has a row per window, with -1 for words
    that are not slots.
    """
    numbers, stop = np.arange(len(codes)), codes == END
    kinds, ends = codes & np.uint64(3), (codes & np.uint64(ENDS)) > 0
    names = kinds == NAME
    either = names & np.concatenate(([True], ends[:-1]))
    literal = codes & ~np.uint64(FACTS)
    continues = (names & ~either)[1:] & names[:-1] | ((codes & np.uint64(SPELT)) > 0)[1:] & (kinds == NUMBER)[:-1]
    begins = np.concatenate(([True], ~continues | ((codes & np.uint64(PARTED)) > 0)[:-1]))
    template = np.where(kinds > 0, kinds, literal)
    slot = np.where(kinds > 0, numbers, -1)
    # The next word that doesn't continue a slot.
    following = np.minimum.accumulate(np.where(begins, numbers, len(codes))[::-1])[::-1]
    following = np.where(stop, numbers, np.append(following[1:], 0))
    at = first = np.flatnonzero(~stop)
    hashes, places = np.zeros(len(at), dtype=np.uint64), []
    for _ in range(size):
        both = np.flatnonzero(either[at])
        as_word = at[both]
        hashes = np.concatenate((hashes, hashes[both])) ^ np.concatenate((template[at], literal[as_word]))
        hashes *= MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        places = [np.concatenate((p, p[both])) for p in places]
        places.append(np.concatenate((slot[at], np.full(len(both), -1))))
        first = np.concatenate((first, first[both]))
        last = np.concatenate((at, as_word))
        at = np.concatenate((following[at], as_word + 1))
    whole = np.flatnonzero(~stop[last])
    first, hashes, slots = first[whole], hashes[whole], np.stack(places, axis=1)[whole]
    # Nothing but slots: all tables of numbers would look alike, so their values count.
    bare = np.flatnonzero((slots >= 0).all(axis=1))
    for place in slots[bare].T:
        hashes[bare] = (hashes[bare] ^ literal[place]) * MULTIPLIER
        hashes[bare] ^= hashes[bare] >> np.uint64(29)
    return first, np.cumsum(begins)[first], hashes.view(np.int64), slots


def _windows(texts: DataFrame, size: int, wanted: np.ndarray | None) -> DataFrame:
    """(id, length, first, position, window, slots) for windows among ``wanted``, or all.

    ``length`` is the number of words at which a window begins.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = TemplateWords()
        # A table of 2^22 bits rules out nearly every window before the exact search.
        table = None
        if shared is not None:
            table = np.zeros(1 << 22, dtype=bool)
            table[shared.value & 0x3FFFFF] = True

        def search(keys: list[int], texts: list[tuple[list[str], np.ndarray]]) -> Iterator[tuple]:
            words = [word for text, _ in texts for word in text]
            first, positions, hashes, places = template_windows(np.concatenate([codes for _, codes in texts]), size)
            begins = np.cumsum([0, *(len(text) for text, _ in texts)])
            chosen, lengths = np.arange(len(first)), None
            if shared is None:
                lengths = np.diff(np.searchsorted(np.unique(first), begins)).tolist()
            else:
                chosen = np.flatnonzero(table[hashes & 0x3FFFFF])
                at = np.searchsorted(shared.value, hashes[chosen])
                chosen = chosen[shared.value[np.minimum(at, len(shared.value) - 1)] == hashes[chosen]]
            owners = np.searchsorted(begins, first[chosen], "right") - 1
            for owner, *where, slots in zip(*(column.tolist() for column in (
                    owners, first[chosen], positions[chosen], hashes[chosen], places[chosen]))):
                values = [words[p].strip(OUTER).lower() if p >= 0 else None for p in slots]
                yield keys[owner], lengths and lengths[owner], *where, values

        for batch in batches:
            rows, keys, texts, size_read = [], [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(template_words(text.as_py() or "", memo))
                size_read += len(texts[-1][0])
                if size_read > WORDS_AT_ONCE:
                    rows += search(keys, texts)
                    keys, texts, size_read = [], [], 0
            if texts:
                rows += search(keys, texts)
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 5, pa.list_(pa.string())))],
                names=["id", "length", "first", "position", "window", "slots"])

    return texts.mapInArrow(run, "id long, length long, first long, position long, window long, slots array<string>")


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each passage the windows whose slots agree with the rest of it, and those with equal slots.

    Where a name or unit of the item meets several values, the most frequent
    one counts.  Equal numbers may well be separate quantities, so each number
    may change by itself.
    """
    memo = TemplateWords()
    for batch in batches:
        covered, equal = [], []
        for passage in batch.column(4).to_pylist():
            windows = [(position, [tuple(pair.values()) for pair in values])
                       for position, values in map(dict.values, passage)]
            met = Counter(pair for _, values in windows for pair in values if memo[pair[0]] & 3 != NUMBER)
            # The most frequent value comes last and stays.
            usual = dict(sorted(met, key=lambda pair: (met[pair], pair)))
            equal.append([at for at, values in windows if all(old == new for old, new in values)])
            covered.append(equal[-1] + [at for at, values in windows
                                        if all(usual.get(old, new) == new for old, new in values)])
        positions = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(covered, positions), pa.array(equal, positions)],
                                         names=["id", "item_id", "windows", "covered", "equal"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window_words: int = 5,
                      min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, reworded) for each benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Similarity
    is the share of the item's template windows that the document has in
    order, either with equal slot values or with every name and unit of the
    item standing for one in the document; ``reworded`` tells that some values
    differ.  Items shorter than
    a window can't be told from ordinary text and match nothing, as do null
    and empty texts.  Rows that share an id are searched together.

    The benchmark's windows go to every task in blocks of bounded size.
    """
    items = stored(_windows(benchmark.select(F.col("item_id").cast("long"), "text"), window_words, None)
                   .select(F.col("id").alias("item_id"), F.col("length").alias("windows"),
                           F.col("first").alias("item_first"), F.col("position").alias("item_position"), "window",
                           F.col("slots").alias("item_slots")), "benchmark-windows")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    distinct = items.select("window").distinct()
    blocks = -(-max(distinct.count(), 1) // WINDOWS_AT_ONCE)
    found = None
    for block in range(blocks):
        part = distinct.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        wanted = np.sort(np.array([row[0] for row in part.collect()], dtype=np.int64))
        if len(wanted):
            seen = _windows(texts, window_words, wanted)
            found = seen if found is None else found.union(seen)
    if found is None:
        found = _windows(texts.limit(0), window_words, None)
    pairs = found.drop("length", "first").join(items, "window").withColumn(
        "shift", F.col("position") - F.col("item_position"))
    values = F.filter(F.arrays_zip("item_slots", "slots"), lambda v: v["item_slots"].isNotNull())
    passages = (pairs.withColumn("values", values).groupBy("id", "item_id", "windows", "shift")
                .agg(F.collect_set(F.struct("item_first", "values")).alias("found")))

    def count(name: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)

    return (passages.mapInArrow(_agreeing, "id long, item_id long, windows long, covered array<long>, "
                                           "equal array<long>")
            .groupBy(F.col("id").alias("doc_id"), "item_id", "windows").agg(count("covered"), count("equal"))
            .withColumn("reworded", F.col("equal") < F.col("covered"))
            .withColumn("similarity", F.col("covered") / F.col("windows"))
            .where(F.col("similarity") >= min_similarity)
            .select("doc_id", "item_id", "similarity", "reworded"))
