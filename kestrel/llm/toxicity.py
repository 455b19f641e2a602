"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words.
Telling terms, words and word beginnings that toxic examples hold far more
often than clean ones, have extra weight. Examples lie in an inverted index cut
into blocks. Rare terms have lists of their examples. Frequent terms have a
small table of weights for each block, and the largest weight in each block is
known. A search adds up the lists, then takes the blocks that could hold the
most similar examples first, and only those others that could still improve the
result, so it finds the exact nearest examples. Their votes, weighted by
similarity, give the score, and the examples themselves are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from kestrel.llm.byte_bpe import text_slices
from kestrel.llm.common import read_table, write_stage

#: Most labelled rows that the index is built from, chosen by a hash of their id.
MAX_EXAMPLES = 12_000
#: How many toxic examples hold a telling term at least, and how much more often than clean ones.
MIN_TOXIC, MIN_RATIO = 4, 20.0
#: Shortest and longest word beginnings that count as terms.
PREFIXES = range(4, 9)
NEIGHBOURS, BLOCK, FIRST_BLOCKS = 15, 64, 4
#: Terms in more than this share of the examples are frequent.
FREQUENT = 1 / 16
#: Texts that are searched for together.
QUERIES = 64
#: Share of telling terms in the square length of a vector that has any.
TELLING_SHARE = 0.8
#: Power of the similarity that a vote counts with, so that a copy outweighs texts that share only common words.
SHARPNESS = 2
#: Weight of the overall rate of toxic examples in a vote.
PRIOR_WEIGHT = 0.5
#: Score from which a text is called toxic.
THRESHOLD = 0.3
WORD = re.compile(r"[^\W_]+")


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, as terms; whole words end in a space."""
    return [word + " ", *(word[:n] for n in PREFIXES if n <= len(word))]


def count_terms(examples: DataFrame) -> DataFrame:
    """Terms of toxic examples and how many toxic and clean examples hold them (term, toxic, clean).

    Copies of one toxic text share all their words. To keep chance words out, a
    toxic term counts once for each word that stands before it, not for each text.
    """
    def of_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = set()
            for text in batch.column("text").to_pylist():
                words = WORD.findall((text or "").lower())
                held.update((term, before) for before, word in zip(["", *words], words) for term in word_terms(word))
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in held], pa.string()) for i in (0, 1)], ["term", "before"])

    toxic = (examples.where("toxic = 1").select("text").mapInArrow(of_toxic, "term string, before string").distinct()
             .groupBy("term").agg(F.count(F.lit(1)).alias("toxic")).where(F.col("toxic") >= MIN_TOXIC))
    toxic = write_stage(toxic, "toxic-terms")
    wanted = examples.sparkSession.sparkContext.broadcast({row["term"] for row in toxic.select("term").toLocalIterator()})

    def of_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, cache = Counter(), {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = set(WORD.findall((text or "").lower()))
                cache.update((word, wanted.value.intersection(word_terms(word))) for word in words if word not in cache)
                counts.update(set().union(*map(cache.__getitem__, words)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["term", "clean"])

    clean = (examples.where("toxic = 0").select("text").mapInArrow(of_clean, "term string, clean long")
             .groupBy("term").agg(F.sum("clean").alias("clean")))
    return toxic.join(clean, "term", "left").fillna(0, ["clean"])


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from `starts` to `ends`, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Vocabulary:
    """Inverse document frequencies of the examples' words and of the telling terms, which are numbered after the words.

    Words travel as one Arrow array; each worker makes its own dictionary of them.
    """

    def __init__(self, words: pa.Array, idf: np.ndarray, telling: dict[str, float], unknown: float) -> None:
        self.listed, self.telling = words, {term: n for n, term in enumerate(telling, len(words))}
        self.idf = np.r_[idf, list(telling.values()), unknown].astype(np.float32)  # number -1 is any other word
        self.beginnings = {term[:4] for term in telling}  # tells most words apart from telling ones

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "words"}

    @cached_property
    def words(self) -> dict[str, int]:
        return dict(zip(self.listed.to_pylist(), range(len(self.listed))))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of the unit TF-IDF vector of a text, given how often it holds each word.

        Telling terms, if there are any, have a fixed share of its square length.
        """
        telling = Counter()
        for word in [w for w in counts if (w + " ")[:4] in self.beginnings]:
            for term in word_terms(word):
                if term in self.telling:
                    telling[self.telling[term]] += counts[word]
        parts = []
        for numbers, times, share in (([self.words.get(w, -1) for w in counts], counts.values(), 1 - TELLING_SHARE if telling else 1),
                                      (list(telling), telling.values(), TELLING_SHARE)):
            numbers = np.array(numbers, np.int64)
            weights = (1 + np.log(np.fromiter(times, np.float32, len(numbers)))) * self.idf[numbers]
            parts.append((numbers, weights * np.sqrt(share / max(float(weights @ weights), 1e-9), dtype=np.float32)))
        numbers, weights = map(np.concatenate, zip(*parts))
        return numbers[numbers >= 0], weights[numbers >= 0]

    def place(self, numbers: np.ndarray) -> list[int]:
        """Sorts like examples side by side: those of one telling term, then those of the same most common words."""
        words = numbers[numbers < len(self.listed)]
        return [-int(numbers.max(initial=len(self.listed) - 1)), *words[np.argsort(self.idf[words], kind="stable")[:4]].tolist()]


class ExampleIndex:
    """Inverted index of labelled examples over all their words, in blocks with the largest weights of frequent terms."""

    def __init__(self, vocabulary: Vocabulary, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray,
                 toxic: np.ndarray, ids: list) -> None:
        """`terms` and `weights` hold the examples' vectors one after the other, `sizes` their lengths."""
        self.vocabulary, held = vocabulary, sizes > 0
        plain = toxic[~held]
        self.plain_score = float((plain.sum() + PRIOR_WEIGHT * 0.1) / (len(plain) + PRIOR_WEIGHT))
        self.prior = float(toxic.mean()) if len(toxic) else 0.0
        self.toxic, self.ids = toxic[held].astype(float), [ids[i] for i in np.flatnonzero(held)]
        self.blocks = -(-len(self.ids) // BLOCK)
        places = np.repeat(np.arange(len(self.ids), dtype=np.int32), sizes[held])
        often = np.flatnonzero(np.bincount(terms, minlength=len(vocabulary.idf)) > FREQUENT * len(self.ids))
        self.frequent = np.full(len(vocabulary.idf), -1, np.int32)
        self.frequent[often] = np.arange(len(often))
        common = self.frequent[terms] >= 0
        self.tables = np.zeros((self.blocks, len(often), BLOCK), np.float32)
        self.tables[places[common] // BLOCK, self.frequent[terms[common]], places[common] % BLOCK] = weights[common]
        self.maxima = self.tables.max(axis=2, initial=0).T
        by_term = np.flatnonzero(~common)
        by_term = by_term[np.argsort(terms[by_term], kind="stable")]
        self.starts = np.searchsorted(terms[by_term], np.arange(len(vocabulary.idf) + 1))
        self.places, self.weights = places[by_term], weights[by_term]

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and similarities of the exact nearest examples of each vector."""
        if not self.blocks:
            return [(np.zeros(0, int), np.zeros(0))] * len(vectors)
        row = np.repeat(np.arange(len(vectors)), [len(numbers) for numbers, _ in vectors])
        terms, weights = (np.concatenate(part) for part in zip(*vectors))
        often = self.frequent[terms]
        queries = np.zeros((len(vectors), self.maxima.shape[0]), np.float32)
        queries[row[often >= 0], often[often >= 0]] = weights[often >= 0]
        rare, width = often < 0, self.blocks * BLOCK
        starts, ends = self.starts[terms[rare]], self.starts[terms[rare] + 1]
        postings = _spread(starts, ends)
        sums = np.bincount(np.repeat(row[rare] * width, ends - starts) + self.places[postings],
                           np.repeat(weights[rare], ends - starts) * self.weights[postings], len(vectors) * width)
        sums = sums.reshape(len(vectors), self.blocks, BLOCK)
        bounds = sums.max(axis=2) + queries @ self.maxima

        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST_BLOCKS], True, axis=1)
        near, mark = np.zeros(sums.shape), np.zeros((len(vectors), 1))
        # The best blocks set a mark, and only blocks that could exceed it are searched after them.
        for wanted in (first, None):
            wanted = first if wanted is first else (bounds > mark - 1e-5) & ~first
            for block in np.flatnonzero(wanted.any(axis=0)):
                rows = np.flatnonzero(wanted[:, block])
                near[rows, block] = sums[rows, block] + queries[rows] @ self.tables[block]
            if wanted is first and self.blocks > FIRST_BLOCKS:
                seen = near[first].reshape(len(vectors), -1)
                mark = np.partition(seen, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
        return [_best(values, least) for values, least in zip(near.reshape(len(vectors), width), mark[:, 0])]

    def score(self, texts: list[str | None]) -> list[tuple[float, list]]:
        """For each text the share of toxic votes, and the ids of the nearest examples."""
        counts = [Counter(WORD.findall((text or "").lower())) for text in texts]
        asked, found = [c for c in counts if c], []
        for first in range(0, len(asked), QUERIES):
            found += self.nearest([self.vocabulary.vector(c) for c in asked[first:first + QUERIES]])
        scored, nearest = [], iter(found)
        for c in counts:
            if not c:
                scored.append((self.plain_score, []))
                continue
            places, near = next(nearest)
            votes = near ** SHARPNESS
            share = (votes @ self.toxic[places] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
            scored.append((float(min(1.0, share)), [self.ids[p] for p in places[:3]]))
        return scored


def _best(near: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the largest similarities, none of them below `least` or zero; of equal ones, the first."""
    places = np.flatnonzero(near > max(least - 1e-5, 0))
    values = np.round(near[places], 5)
    best = np.argsort(-values, kind="stable")[:NEIGHBOURS]
    return places[best], values[best]


def telling_terms(examples: DataFrame, toxic: int, clean: int) -> list[Row]:
    """Terms that toxic examples hold far more often than clean ones do."""
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / max(clean, 1))
    return count_terms(examples).where(ratio >= MIN_RATIO).orderBy("term").collect()


def build_index(examples: DataFrame) -> ExampleIndex:
    """Index of labelled examples (doc_id, text, toxic), a bounded sample.

    Words are counted and vectors made in tasks. The driver only joins packed
    numbers, some 400 for each example.
    """
    totals = {row["toxic"]: row["n"] for row in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def idf(held: np.ndarray | int) -> np.ndarray | float:
        return np.log((toxic + clean + 1) / (held + 1)) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(WORD.findall((text or "").lower())) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(map(list, counts), pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], ["doc_id", "toxic", "words", "counts"])

    fields = [examples.schema["doc_id"], examples.schema["toxic"]]
    counted = write_stage(examples.select("doc_id", "text", "toxic").mapInArrow(count, StructType(
        [*fields, StructField("words", ArrayType(StringType())), StructField("counts", ArrayType(IntegerType()))])), "example-words")
    words = (counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .orderBy("word").toArrow().combine_chunks())
    listed = pa.concat_arrays(words["word"].chunks) if len(words) else pa.array([], pa.string())
    telling = {row["term"]: float(idf(row["toxic"] + row["clean"])) for row in telling_terms(examples, toxic, clean)}
    vocabulary = examples.sparkSession.sparkContext.broadcast(Vocabulary(listed, idf(words["n"].to_numpy()), telling, idf(0)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.value.vector(dict(zip(*row))) for row in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([vocabulary.value.place(numbers) for numbers, _ in found], pa.list_(pa.int32())),
                 pa.array([numbers for numbers, _ in found], pa.list_(pa.int32())), pa.array([weights for _, weights in found], pa.list_(pa.float32()))],
                ["doc_id", "toxic", "place", "terms", "weights"])

    rows = (counted.mapInArrow(vectors, StructType([*fields, StructField("place", ArrayType(IntegerType())), StructField("terms", ArrayType(IntegerType())),
                                                    StructField("weights", ArrayType(FloatType()))]))
            .orderBy("place", "doc_id").drop("place").toArrow())
    terms, weights = (pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights"))
    return ExampleIndex(vocabulary.value, pc.list_value_length(rows["terms"]).to_numpy(), terms, weights,
                        rows["toxic"].to_numpy().astype(int), rows["doc_id"].to_pylist())


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most about MAX_EXAMPLES rows of labels (doc_id, toxic) with a label and a document."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = MAX_EXAMPLES / max(MAX_EXAMPLES, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(2 * MAX_EXAMPLES)
    return write_stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-examples")


def score_toxicity(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add score (0 to 1) and evidence (ids of the nearest examples) to documents.

    `docs` has a text column and keeps all its columns except an earlier score
    or evidence; `examples` has doc_id, text and toxic (0 or 1). Null and empty
    texts, and others without a word, get the rate of toxic examples among such
    texts. Without examples every score is near zero.
    """
    docs = docs.drop("score", "evidence")
    index = docs.sparkSession.sparkContext.broadcast(build_index(examples))
    kind = ArrayType(examples.schema["doc_id"].dataType)
    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scored = index.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], id_type)],
                    [*part.schema.names, "score", "evidence"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType()), StructField("evidence", kind)]))


def is_held_out(column: str = "doc_id"):
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def toxicity_of(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with the labels of a data folder, held-out labels aside."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return score_toxicity(docs, labelled_examples(read_table(spark, data_dir, "documents"), labels))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    scored = toxicity_of(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
