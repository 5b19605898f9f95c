"""Language-model scores by logistic mixing of bit predictors.

A text is a sequence of words and one end mark.  Its bytes are predicted bit by
bit: several contexts - the last one, two, three, five and seven bytes, and the
word before with the beginning of the current one - tell how often ones and
zeros followed them in all training texts, and a logistic mixture joins these
predictions.  Contexts reach into the words before, so word order and repeated
phrases count.  The weights are gated by how often the longest contexts were
seen, and learned online; an adaptive map then refines the mixed probability.

Counts are exact, and there are as many as the texts have contexts.  No process
holds all of them: positions are dealt out by the last three bytes, so that all
occurrences of a longer context meet in one group, which counts, learns and
scores by itself.  Only the counts of the two shortest contexts are shared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import written

#: Bytes before a position that its key holds, above the byte at the position.
REACH = 7

#: Bytes that each predictor sees: counted over all texts, and within a group.
SHARED_ORDERS, GROUP_ORDERS = (1, 2), (3, 5, 7)

#: All of these, and the word before with the beginning of the current one.
PREDICTORS = len(SHARED_ORDERS) + len(GROUP_ORDERS) + 1

#: Positions in a group, on average.
GROUP_POSITIONS = 1_000_000

#: Bytes and texts that are cut into positions together; their numbers have 15 bits.
BLOCK_BYTES, BLOCK_TEXTS = 2_000_000, 1 << 15

#: Added to both counts of a bit.
PRIOR = 0.2

#: Steps of the count of each of the two longest contexts, for the sets of mixing weights.
GATES = 4

#: Steps of the adaptive map over the mixed prediction.
STEPS = 33

#: Positions mixed before the weights move, and how far they move.
MINIBATCH, RATE = 8_192, 0.2

#: Units of a log10 probability: sums of whole numbers do not depend on their order.
UNIT = 1 << 20

#: The end of a text, as a word that no text contains.
END = b"\n"

#: Words with at least this share of all tokens are sent to all tasks: a million at most.
COMMON_SHARE = 1e-6


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def positions(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each byte of ``texts``: its key, its word context and the number of its text.

    The lowest byte of a key is the byte itself, the next one the byte before it,
    and so on; zeros stand before a text.  The word context is a hash of the word
    before and the beginning of the current one.
    """
    spelled = [b" ".join(words_of(text)) + b" " for text in texts]
    sizes = np.fromiter(map(len, spelled), dtype=np.int64, count=len(spelled))
    data = np.frombuffer(b"".join(bytes(REACH) + text for text in spelled), dtype=np.uint8)
    number = np.repeat(np.arange(len(spelled)), sizes)
    at = np.arange(len(number)) + REACH * (number + 1)
    wide = data.astype(np.uint64)
    keys = np.zeros(len(at), dtype=np.uint64)
    for back in range(REACH + 1):
        keys |= wide[at - back] << np.uint64(8 * back)

    first = np.cumsum(sizes) - sizes
    own = data[at]
    starts_word = np.concatenate([[True], own[:-1] == 32])
    starts = np.flatnonzero(starts_word)
    before = np.where(np.isin(starts, first), starts, np.concatenate([[0], starts[:-1]]))
    start = before[np.cumsum(starts_word) - 1]
    # Sums of bytes times powers, divided by the power at the start: equal for equal strings.
    factor = 0x9E3779B97F4A7C15
    powers, inverses = (
        np.multiply.accumulate(np.full(len(at), x, dtype=np.uint64)) for x in (factor, pow(factor, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((own + np.uint64(1)) * powers)])
    contexts = _scrambled((sums[:-1] - sums[start]) * inverses[start])
    return keys, (contexts >> np.uint64(32)).astype(np.uint32), number


def node_counts(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``keys``, their counts by bits, and where each of ``keys`` is among them.

    A key is a context and, in its lowest byte, what follows.  Column ``b`` counts
    what followed the context with the same first ``b`` bits.
    """
    distinct, where = np.unique(keys, return_inverse=True)
    own = np.bincount(where, n, minlength=len(distinct))
    counts = np.empty((len(distinct), 9), dtype=np.float32)
    for bits in range(9):
        node = distinct >> np.uint64(8 - bits)
        changed = np.ones(len(node), dtype=bool)
        changed[1:] = node[1:] != node[:-1]
        edges = np.flatnonzero(changed)
        counts[:, bits] = np.repeat(np.add.reduceat(own, edges), np.diff(edges, append=len(node)))
    return distinct, counts, where.astype(np.int32)


def _ending(keys: np.ndarray, order: int) -> np.ndarray:
    """``keys`` with only the last ``order`` bytes of their contexts."""
    return keys & np.uint64((1 << 8 * (order + 1)) - 1)


class Mixture:
    """Mixing weights and the adaptive map.

    All odds are those of the bit that did follow, against the other one.
    """

    def __init__(self) -> None:
        self.weights = np.full((GATES * GATES, PREDICTORS), 1.5 / PREDICTORS, dtype=np.float32)
        self.hits = 20 / (1 + np.exp(-np.linspace(-8, 8, STEPS)))

    def _mixed(self, counts: np.ndarray, bit: int, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds by each predictor, sets of weights and mixed odds, with ``own`` occurrences left out."""
        seen, total = counts[..., bit + 1] - own, counts[..., bit] - own
        odds = np.log((seen + np.float32(PRIOR)) / (total - seen + np.float32(PRIOR)))
        steps = np.minimum(GATES - 1, np.log2(1 + total[-2:])).astype(np.int64)
        gate = steps[0] * GATES + steps[1]
        return odds, gate, np.clip(np.einsum("nk,kn->n", self.weights[gate], odds), -30, 30)

    @staticmethod
    def _step(mixed: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(mixed, -8, 8) + 8) * (STEPS - 1) / 16).astype(np.int64)

    def learn(self, counts: np.ndarray, n: np.ndarray) -> None:
        """Move along positions that occur ``n`` times, each predicted as if it were new."""
        for bit in range(8):
            odds, gate, mixed = self._mixed(counts, bit, 1)
            error = n / (1 + np.exp(mixed))
            total = np.bincount(gate, n, minlength=len(self.weights)) + 1
            for k, each in enumerate(odds):
                self.weights[:, k] += RATE * np.bincount(gate, error * each, minlength=len(total)) / total
            self.hits += np.bincount(self._step(mixed), n, minlength=STEPS)

    def log10(self, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of the byte at each position."""
        # A hit at some odds is a miss at the opposite ones.
        refined = self.hits / (self.hits + self.hits[::-1])
        result = np.zeros(counts.shape[1])
        for bit in range(8):
            _, _, mixed = self._mixed(counts, bit, 0)
            result += np.log10((1 / (1 + np.exp(-mixed)) + refined[self._step(mixed)]) / 2)
        return result


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, the first bytes of all of them first."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """What ``packed`` made ``data`` of."""
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(plain, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def group_costs(
    keys: np.ndarray, contexts: np.ndarray, learned: np.ndarray, shared: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """The negative log10 probability of each position of a group, in ``UNIT``.

    ``learned`` is how often training texts have each.  ``shared`` has the distinct
    keys and counts of each of ``SHARED_ORDERS``.
    """
    # Equal positions are scored once.  Their hashes also put them in a mixed order.
    hashes = _scrambled(keys ^ _scrambled(contexts + np.uint64(1)))
    _, first, where = np.unique(hashes, return_index=True, return_inverse=True)
    n = np.bincount(where, learned, minlength=len(first))
    keys, contexts = keys[first], contexts[first].astype(np.uint64)
    tables = []
    for order, (distinct, counts) in zip(SHARED_ORDERS, shared, strict=True):
        tables.append((counts, np.searchsorted(distinct, _ending(keys, order)).astype(np.int32)))
    local = [_ending(keys, order) for order in GROUP_ORDERS]
    for own in [*local, contexts << np.uint64(32) | _ending(keys, 3)]:
        tables.append(node_counts(own, n)[1:])

    def counts_of(part: np.ndarray) -> np.ndarray:
        return np.stack([counts[at[part]] for counts, at in tables])

    mixture = Mixture()
    known = np.flatnonzero(n)
    for start in range(0, len(known), MINIBATCH):
        part = known[start : start + MINIBATCH]
        mixture.learn(counts_of(part), n[part])
    costs = np.empty(len(keys), dtype=np.int64)
    for start in range(0, len(keys), MINIBATCH):
        part = np.arange(start, min(start + MINIBATCH, len(keys)))
        costs[part] = np.rint(-UNIT * mixture.log10(counts_of(part)))
    return costs[where]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The first row number, the marks of training texts and the positions of texts in a row."""
    for batch in batches:
        row = batch["row"].to_numpy()
        learned = batch["learned"].to_numpy(zero_copy_only=False).astype(bool)
        size = np.cumsum(batch["n_bytes"].to_numpy()) // BLOCK_BYTES
        cuts = np.flatnonzero((np.diff(row) != 1) | (np.diff(size) != 0)) + 1
        edges = [0, *cuts.tolist(), len(row)]
        for start, end in zip(edges, edges[1:], strict=False):
            for a in range(start, end, BLOCK_TEXTS):
                b = min(end, a + BLOCK_TEXTS)
                yield int(row[a]), learned[a:b], positions(batch["text"].slice(a, b - a).to_pylist())


def text_scores(texts: DataFrame) -> DataFrame:
    """``row`` and ``score``, the log10 probability of each text.

    ``texts`` has ``row``, a different number for each row, ``text``, ``n_bytes``
    and ``learned``, which marks the training texts.
    """

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learned, (keys, _, number) in _blocks(batches):
            grams, where = np.unique(_ending(keys, max(SHARED_ORDERS)).astype(np.uint32), return_inverse=True)
            n = np.bincount(where, learned[number]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], ["gram", "n"])

    columns = texts.select("row", "learned", "n_bytes", "text")
    grams = columns.mapInArrow(short, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    gram, n = grams["gram"].to_numpy().astype(np.uint64), grams["n"].to_numpy()
    counted = [node_counts(_ending(gram, order), n)[:2] for order in SHARED_ORDERS]
    shared = texts.sparkSession.sparkContext.broadcast(counted)
    total = texts.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    groups = 1 + total // GROUP_POSITIONS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, learned, (keys, contexts, number) in _blocks(batches):
            group = (_scrambled(_ending(keys, 3) >> np.uint64(8)) % np.uint64(groups)).astype(np.int32)
            # Equal positions of a block are sent once, with all the texts that have them.
            order = np.lexsort((contexts, keys, group))
            marked = (number * 2 + learned[number]).astype(np.uint16)[order]
            group, keys, contexts = group[order], keys[order], contexts[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (contexts[1:] != contexts[:-1])
            own = np.flatnonzero(new)
            times = np.diff(own, append=len(order)).astype(np.uint32)
            edges = np.flatnonzero(np.diff(group, prepend=-1))
            arrays = [pa.array(group[edges]), pa.array([first] * len(edges), pa.int64())]
            arrays.append(pa.array([packed(x) for x in np.split(marked, edges[1:])]))
            cuts = np.searchsorted(own, edges[1:])
            for values in (times, keys[own], contexts[own]):
                arrays.append(pa.array([packed(x) for x in np.split(values, cuts)]))
            yield pa.RecordBatch.from_arrays(arrays, ["group", "first", "marked", "times", "keys", "contexts"])

    def score(table: pa.Table) -> pa.Table:
        kinds = {"marked": np.uint16, "times": np.uint32, "keys": np.uint64, "contexts": np.uint32}
        blocks = {name: [unpacked(x.as_py(), kind) for x in table[name]] for name, kind in kinds.items()}
        marked, times, keys, contexts = (np.concatenate(x) for x in blocks.values())
        learned = np.add.reduceat((marked & 1).astype(np.int64), np.cumsum(times, dtype=np.int64) - times)
        costs = np.repeat(group_costs(keys, contexts, learned, shared.value), times)
        texts_of, sums, start = [], [], 0
        for block in blocks["marked"]:
            found, where = np.unique(block >> 1, return_inverse=True)
            texts_of.append(packed(found))
            sums.append(packed(np.bincount(where, costs[start : start + len(block)]).astype(np.int64)))
            start += len(block)
        return pa.table({"first": table["first"], "texts": texts_of, "costs": sums})

    def add(table: pa.Table) -> pa.Table:
        number = np.concatenate([unpacked(x.as_py(), np.uint16) for x in table["texts"]])
        cost = np.bincount(number, np.concatenate([unpacked(x.as_py(), np.int64) for x in table["costs"]]))
        return pa.table({"row": table["first"][0].as_py() + np.arange(len(cost)), "score": -cost / UNIT})

    schema = "group int, first long, marked binary, times binary, keys binary, contexts binary"
    dealt = columns.mapInArrow(deal, schema)
    scored = dealt.groupBy("group").applyInArrow(score, "first long, texts binary, costs binary")
    return scored.groupBy("first").applyInArrow(add, "row long, score double")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A to Z lower-cased, and its end."""
    return [*(text or "").encode().lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())], ["word", "n"]
            )

    counted = texts.select("text").mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of all rows of ``docs`` by what the rows where ``learn`` holds contain.

    Columns: ``doc_id``, ``learned`` (the value of ``learn``), ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts), ``score`` (by the mixture) and
    ``bits_per_byte`` (of words and the marks after them, by the mixture).  A
    NULL text is an empty one: only its end is scored.  Each row is scored by
    itself, so repeated rows get equal results.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    vocabulary = written(count_words(rows.where("learned")), "lm_scoring")
    distinct, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = tokens + 0.1 * (distinct + 1)
    frequent = vocabulary.where(F.col("n") >= max(2, int(tokens * COMMON_SHARE))).select("word", "n").toArrow()
    base = np.log10((frequent["n"].to_numpy() + 0.1) / total).tolist()
    known = dict(zip(frequent["word"].to_pylist(), base, strict=True))
    known_words = vocabulary.sparkSession.sparkContext.broadcast(known)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        look_up = known_words.value
        for batch in batches:
            result = []
            for text in batch["text"]:
                words = words_of(text.as_py())
                counts = Counter(words)
                rare = [word for word in counts if word not in look_up]
                times = [counts.pop(word) for word in rare]
                number += 1
                result.append(
                    {
                        "row": number,
                        "n_tokens": len(words),
                        "n_bytes": sum(map(len, words)) + len(words),
                        "n_known": sum(counts.values()),
                        "base_score": sum(n * look_up[word] for word, n in counts.items()),
                        "rare": rare,
                        "times": times,
                    }
                )
            table = pa.RecordBatch.from_pylist(result, schema=sums_schema) if result else None
            if table:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *table.columns], [*batch.schema.names, *table.schema.names]
                )

    whole, real = pa.int64(), pa.float64()
    types = {"row": whole, "n_tokens": whole, "n_bytes": whole, "n_known": whole, "base_score": real}
    sums_schema = pa.schema([*types.items(), ("rare", pa.list_(pa.binary())), ("times", pa.list_(whole))])
    partial = written(
        rows.select("doc_id", "learned", "text").mapInArrow(
            sums,
            "doc_id long, learned boolean, text string, row long, n_tokens long, n_bytes long, n_known long, "
            "base_score double, rare array<binary>, times array<long>",
        ),
        "lm_scoring",
    )

    pairs = partial.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
    rare = (
        pairs.select("row", F.col("x.rare").alias("word"), "x.times")
        .join(vocabulary, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / total)).alias("base"),
        )
    )

    def with_rare(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return (
        partial.drop("rare", "times", "text")
        .join(rare, "row", "left")
        .join(text_scores(partial), "row")
        .select(
            "doc_id",
            "learned",
            "n_tokens",
            with_rare("n_known", "known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            with_rare("base_score", "base"),
            "score",
            "n_bytes",
        )
        .withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("n_bytes"))
        .drop("n_bytes")
    )
