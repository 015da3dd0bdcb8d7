"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Tokens are the words of a text with A-Z in lower case, then one end token. A pair of
neighbouring tokens seen ``c`` times is put into the filter once for each level up to
the logarithm of ``c``. Probing level after level until one is missing gives back the
quantised count; the filter holds no pairs themselves. It consists of blocks that are
filled where the counts are made, with at least eight bits for each entry.

The filter holds every pair of the training texts, so it grows with them. To score texts,
each is read once: its tokens travel to the slice of the filter that holds their pairs, a
slice being about ``FILTER_BYTES`` at most, and the sums of all slices are added for each text.

The probability of a token after another is its pair count, smoothed with the token's
own probability by a weight that grows with the count of the first one. The counts of
single words are exact. Those of the ``FREQUENT`` most frequent ones are broadcast;
tokens that need a rarer word's count wait for a join. An unknown word counts as seen once.

The baseline is the unigram model with one added to every count.

Missing texts are empty and consist of the end token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import corpus_table, remainder_of_id, written
from panelcast.llm.words import chunks, mix, split_words

FREQUENT = 1_000_000
FILTER_BYTES = 1 << 26
LEAST_SLICES = 32
BLOCK_BITS = 21
ENTRY_BITS = 8
TASK_BLOCKS = 16
LEVEL_BASE = 1.5
SMOOTHING, SMOOTHING_POWER = 1.0, 0.8
END = np.uint64(0x1F83D9ABFB41BD6B)
_STEP = np.uint64(0xA0761D6478BD642F)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of a slice of texts, the token before each (the end token at a start), and its text."""
    words = split_words(texts, lower=True)
    ends = words.first[1:] + np.arange(len(texts))
    token = np.full(len(words.hash) + len(texts), END)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = words.hash
    before = np.concatenate([[END], token[:-1]]).astype(np.uint64)
    return token, before, np.repeat(np.arange(len(texts)), words.counts + 1)


def _counted(values: np.ndarray, names: list[str], *more) -> pa.RecordBatch:
    distinct, counts = np.unique(values, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts), *(pa.array(f(distinct)) for f in more)], names)


def _word_counts(batches):
    for batch in batches:
        if batch.num_rows:
            yield _counted(np.concatenate([tokens(texts)[0] for _, texts in chunks(batch["text"])]), ["word", "n"])


def pair_hash(token: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + token)


def _bits(pair: np.ndarray, level: int) -> np.ndarray:
    """Three places in its block for a pair at a level."""
    name = mix(pair + np.uint64(level * int(_STEP) % (1 << 64)))
    return np.stack([(name >> np.uint64(s)) & np.uint64((1 << BLOCK_BITS) - 1) for s in (0, 21, 42)]).astype(np.int64)


@dataclass
class LogFrequencyFilter:
    """A slice of the filter; a pair belongs to the block that its hash names.

    ``start`` and ``size`` are in bits and cover the blocks of all slices; only those of this slice are asked for.
    """

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def counts(self, pair: np.ndarray) -> np.ndarray:
        """Quantised counts, 0 where the first level is missing."""
        out, live, level = np.zeros(len(pair)), np.arange(len(pair)), 0
        block = (pair % np.uint64(len(self.start))).astype(np.int64)
        start, mask = self.start[block], self.size[block] - 1
        while len(live):
            level += 1
            there = np.ones(len(live), bool)
            for at in _bits(pair[live], level):
                at = (at & mask[live]) + start[live]
                there &= (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            live = live[there]
            out[live] = max(1.0, 1.2 * LEVEL_BASE ** (level - 1))
        return out


@dataclass
class FrequentWords:
    """Exact counts of frequent words, found by the leading bits of their hashes; place -1 has count 0."""

    word: np.ndarray
    n: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.word)
        self.word, self.n = np.append(self.word[order], np.uint64(0)), np.append(self.n[order], 0)
        self.shift = np.uint64(64 - max(1, len(order).bit_length()))
        self.start = np.searchsorted(self.word[:-1] >> self.shift, np.arange((1 << int(64 - int(self.shift))) + 1, dtype=np.uint64))

    def places(self, token: np.ndarray) -> np.ndarray:
        """Where each token stands in ``word`` and ``n``, -1 for those that are not frequent."""
        out, live = np.full(len(token), -1, np.int32), np.arange(len(token))
        at, end = (self.start[(token >> self.shift).astype(np.int64) + i] for i in (0, 1))
        while len(live):
            more = at[live] < end[live]
            live = live[more]
            same = self.word[at[live]] == token[live]
            out[live[same]] = at[live[same]]
            live = live[~same]
            at[live] += 1
        return out


@dataclass
class LanguageModel:
    """``blocks`` is the written filter (``block``, ``bits``), ``sizes`` the bytes of each block."""

    blocks: DataFrame
    sizes: np.ndarray
    frequent: FrequentWords
    total: int
    distinct: int

    def slices(self) -> np.ndarray:
        """For each block the number of its slice."""
        ends = np.cumsum(self.sizes)
        most = max(1, min(FILTER_BYTES, int(ends[-1]) // LEAST_SLICES))
        return np.unique((ends - self.sizes) // most, return_inverse=True)[1].astype(np.int32)


def log_probability(pair: np.ndarray, own: np.ndarray, context: np.ndarray, total: int) -> np.ndarray:
    """log10 probability of tokens from the counts of their pairs, of themselves and of the tokens before them."""
    own, context = np.maximum(own, 1) / (total + 1), np.maximum(context, 1)
    weight = SMOOTHING * context ** SMOOTHING_POWER
    return np.log10((np.minimum(pair, context) + weight * own) / (context + weight))


def _pair_blocks(training: DataFrame, blocks: int) -> DataFrame:
    """Count all pairs and fill the filter where the counts are; written."""

    def counted(batches):
        for batch in batches:
            if batch.num_rows:
                pairs = np.concatenate([pair_hash(*tokens(texts)[:2]) for _, texts in chunks(batch["text"])])
                yield _counted(pairs, ["pair", "n", "block"], lambda x: (x % np.uint64(blocks)).astype(np.int32))

    def filled(batches):
        own: dict[int, np.ndarray] = {}
        entries: dict[int, int] = {}
        for batch in batches:
            pair, block = batch["pair"].to_numpy().view(np.uint64), batch["block"].to_numpy()
            levels = 1 + np.floor(np.log(batch["n"].to_numpy()) / np.log(LEVEL_BASE) + 1e-9).astype(int)
            for level in range(1, levels.max(initial=0) + 1):
                high = levels >= level
                places, of = _bits(pair[high], level), block[high]
                for b in np.unique(of):
                    bits = own.setdefault(int(b), np.zeros(1 << BLOCK_BITS, bool))
                    bits[places[:, of == b]] = True
                    entries[int(b)] = entries.get(int(b), 0) + int((of == b).sum())
        for b, bits in own.items():
            while len(bits) >= max(16, 2 * ENTRY_BITS * entries[b]):
                bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["block", "bits"])

    pairs = training.mapInArrow(counted, "pair long, n long, block int")
    tasks = blocks // TASK_BLOCKS
    many = tasks > int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (pairs.repartition(tasks, "block") if many else pairs.repartition("block")).groupBy("block", "pair").agg(F.sum("n").alias("n"))
    return written(counts.select("block", "pair", "n").mapInArrow(filled, "block int, bits binary"), "pair-filter")


def fit_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts in ``docs``, and the written exact counts of their words (``word``, ``n``)."""
    training = docs.select("text")
    words = written(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = F.floor(F.log2("n") * 8).alias("size")
    sizes = words.groupBy(size).agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    total, distinct = sum(r.n for r in sizes), sum(r.words for r in sizes)
    held = np.cumsum([r.words for r in sizes])
    least = min((r.least for r, h in zip(sizes, held) if h <= FREQUENT), default=total + 1)
    top = words.filter((F.col("n") >= least) | (F.col("word") == int(END.view(np.int64)))).toArrow()
    frequent = FrequentWords(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy())
    block_bytes = np.ones(-(-ENTRY_BITS * max(total, 1) // (1 << BLOCK_BITS)), np.int64)
    blocks = _pair_blocks(training, len(block_bytes))
    for row in blocks.select("block", F.length("bits").alias("bytes")).collect():
        block_bytes[row.block] = row.bytes
    return LanguageModel(blocks, block_bytes, frequent, total, distinct), words


#: Tokens that wait for the count of a rarer word, their own (``own`` is 0) or that of the one before.
WAITING = "array<struct<text: int, word: long, before: long, own: long, context: long, pair: double>>"
#: The texts of a part, with the sums that need no pairs.
DOCS = "array<struct<doc_id: long, n_tokens: long, n_known: long, logs: double>>"


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two of the ``ends``."""
    return pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def _structs(ends: np.ndarray, **columns: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))


def _questions(docs: DataFrame, slices: np.ndarray, frequent: Broadcast) -> DataFrame:
    """The tokens of each part of the texts, one row for each slice of the filter that holds some of their pairs.

    ``texts`` counts the tokens of each text. ``word`` and ``before`` are places among the
    frequent words; the hashes of others follow in ``rare``.
    """

    def asked(batches):
        words, part_id = frequent.value, TaskContext.get().partitionId() << 32
        end = words.places(np.array([END]))
        for batch in batches:
            for row, part in chunks(batch["text"]):
                token, before, text = tokens(part)
                word = words.places(token)
                own = words.n[word]
                add = lambda values: np.bincount(text, values, len(part))
                sums = {"n_tokens": np.bincount(text, minlength=len(part)), "n_known": add(own > 0).astype(np.int64), "logs": add(np.log10(own + 1))}
                of = slices[(pair_hash(token, before) % np.uint64(len(slices))).astype(np.int64)]
                order = np.argsort(of, kind="stable")
                asks, first = np.unique(of[order], return_index=True)
                ends = np.append(first, len(order))
                context = np.concatenate([end, word[:-1]])
                texts = [np.bincount(text[order[a:b]], minlength=len(part)).astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                rare = [np.concatenate([token[o][word[o] < 0], before[o][context[o] < 0]]).tobytes()
                        for o in (order[a:b] for a, b in zip(ends[:-1], ends[1:]))]
                ids = batch["doc_id"].slice(row, len(part))
                docs_ends = np.append(0, np.full(len(asks), len(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asks), pa.array(np.full(len(asks), part_id)), _structs(docs_ends, doc_id=ids, **sums), pa.array(texts, pa.binary()),
                     _binary(word[order], ends), _binary(context[order], ends), pa.array(rare, pa.binary())],
                    ["slice", "part", "docs", "texts", "word", "before", "rare"])
                part_id += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        asked, f"slice int, part long, docs {DOCS}, texts binary, word binary, before binary, rare binary")


def _answers(questions: DataFrame, model: LanguageModel, slices: np.ndarray, frequent: Broadcast) -> DataFrame:
    """For each part of the texts the sums of all slices (``scores``, one array each) and the tokens that wait; written."""
    sizes, total = model.sizes, model.total
    blocks = (model.blocks.join(F.broadcast(questions.sparkSession.createDataFrame(
        [(i, int(s)) for i, s in enumerate(slices)], "block int, slice int")), "block"))

    def answered(batches):
        words, current, pairs = frequent.value, -1, None
        for batch in batches:
            rows = []
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).select(
                    ["slice", "block", "bits", "texts", "word", "before", "rare"]).to_pylist()):
                if row["slice"] != current:
                    current, held = row["slice"], np.flatnonzero(slices == row["slice"])
                    start = np.zeros(len(sizes), np.int64)
                    start[held] = 8 * (np.cumsum(sizes[held]) - sizes[held])
                    pairs = LogFrequencyFilter(np.zeros(sizes[held].sum(), np.uint8), start, 8 * sizes)
                if row["bits"] is not None:
                    at = pairs.start[row["block"]] // 8
                    pairs.data[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
                    continue
                counts, word, before = (np.frombuffer(row[c], np.int32) for c in ("texts", "word", "before"))
                rare = np.frombuffer(row["rare"], np.uint64)
                token, last, late = words.word[word], words.word[before], int((word < 0).sum())
                token[word < 0], last[before < 0] = rare[:late], rare[late:]
                own, context, pair = words.n[word], words.n[before], pairs.counts(pair_hash(token, last))
                text, waits = np.repeat(np.arange(len(counts), dtype=np.int32), counts), (own == 0) | (context == 0)
                score = np.bincount(text, np.where(waits, 0.0, log_probability(pair, own, context, total)), len(counts))
                rows.append((score.tobytes(), [x[waits] for x in (text, token.view(np.int64), last.view(np.int64), own, context, pair)]))
            if rows:
                asked = batch.filter(batch["bits"].is_null())
                waiting = [np.concatenate(x) for x in zip(*(w for _, w in rows))]
                ends = np.cumsum([0, *(len(w[0]) for _, w in rows)])
                yield pa.RecordBatch.from_arrays(
                    [asked["part"], asked["docs"], pa.array([s for s, _ in rows], pa.binary()),
                     _structs(ends, **dict(zip(["text", "word", "before", "own", "context", "pair"], waiting)))], ["part", "docs", "score", "waiting"])

    # The blocks of a slice come before the questions to it.
    dealt = (questions.unionByName(blocks, allowMissingColumns=True).repartitionById(int(slices.max()) + 1, F.col("slice"))
             .sortWithinPartitions("slice", F.col("bits").isNull()))
    answers = dealt.mapInArrow(answered, f"part long, docs {DOCS}, score binary, waiting {WAITING}")
    return written(answers.groupBy("part").agg(F.flatten(F.collect_list("docs")).alias("docs"), F.collect_list("score").alias("scores"),
                                               F.flatten(F.collect_list("waiting")).alias("waiting")), "text-scores")


def _add_waiting(parts: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """One row for each text: look up the rarer words and add the tokens that waited for them."""

    def added(batches):
        for batch in batches:
            docs, waiting, found = batch["docs"], batch["waiting"], batch["found"].flatten()
            first = np.cumsum(np.append(0, docs.value_lengths().to_numpy()))
            doc_id, *sums = docs.flatten().flatten()
            text, word, before, own, context, pair = (x.to_numpy(zero_copy_only=False) for x in waiting.flatten().flatten())
            text = text + np.repeat(first[:-1], waiting.value_lengths().to_numpy())
            score = np.concatenate([np.zeros(0), *(np.sum([np.frombuffer(s) for s in scores], axis=0) for scores in batch["scores"].to_pylist())])
            rare, n = (x.to_numpy(zero_copy_only=False) for x in found.flatten())
            rare, at = np.unique(rare, return_index=True)
            rare, n = np.append(rare, 0), np.append(n[at], 0)

            def count(w):
                at = np.searchsorted(rare[:-1], w)
                return np.where(rare[at] == w, n[at], 0)

            late = own == 0
            own, context = np.where(late, count(word), own), np.where(context == 0, count(before), context)
            add = lambda values: np.bincount(text, values, first[-1])
            n_tokens, n_known, logs = (x.to_numpy() for x in sums)
            yield pa.RecordBatch.from_arrays(
                [doc_id, *(pa.array(x) for x in (n_tokens, n_known + add(late & (own > 0)).astype(np.int64), logs + add(np.where(late, np.log10(own + 1), 0.0)),
                                                 score + add(log_probability(pair, own, context, total))))], ["doc_id", "n_tokens", "n_known", "logs", "score"])

    needs = lambda count, word: F.transform(F.filter("waiting", lambda x: x[count] == 0), lambda x: x[word])
    found = (parts.select("part", F.explode(F.array_distinct(F.concat(needs("own", "word"), needs("context", "before")))).alias("word"))
             .join(words, "word").groupBy("part").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    return (parts.join(found, "part", "left").select("docs", "scores", "waiting", F.coalesce("found", F.array().cast("array<struct<word: long, n: long>>")).alias("found"))
            .mapInArrow(added, "doc_id long, n_tokens long, n_known long, logs double, score double"))


def score_texts(docs: DataFrame, model: LanguageModel, words: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row."""
    total, distinct, slices = model.total, model.distinct, model.slices()
    frequent = docs.sparkSession.sparkContext.broadcast(model.frequent)
    parts = _answers(_questions(docs, slices, frequent), model, slices, frequent)
    return _add_waiting(parts, words, total).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus; a seventh of the ids is held out of the counts."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 7) == 2
    scores = score_texts(docs, *fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
