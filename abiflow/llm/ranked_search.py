"""Rank documents for queries by their words, reading impact lists no further than needed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.session import materialize, ship_package, table

BEST = 10
#: Queries that are ranked in one pass over the documents; more take further passes.
QUERIES = 5_000
#: Occurrences of query terms after which a task closes a block of documents.
POSTINGS = 4_000_000
#: How much a document's length counts, in percent of its deviation from the mean.
LENGTH_SHARE = 75

_TERM = ta.alphanumeric()
_PARTS = ("ids", "named", "lengths", "terms", "places", "times")


class ImpactLists:
    """A block of documents as one list a term, both by impact and by document.

    `terms`, `places` and `times` say how often a term occurs in the document
    at a place; `lengths` are the documents' lengths relative to the mean.
    """

    def __init__(self, terms: np.ndarray, places: np.ndarray, times: np.ndarray, lengths: np.ndarray, count: int):
        order = np.lexsort([places, terms])
        terms, self.document, times = terms[order], places[order], times[order].astype(np.int64)
        self.impact = 10**9 * times // (1000 * times + 8 * lengths[self.document])
        self.bounds = np.searchsorted(terms, np.arange(count + 1))
        self.best_first = np.lexsort([-self.impact, terms])
        self.position = np.empty(len(terms), np.int64)
        self.position[self.best_first] = np.arange(len(terms))
        self.documents = len(lengths)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and scores of documents among which are all of the k best, and how many were scored.

        Every document met in one list is looked up in all others, which marks
        its position there too.  A list's best position is the last one up to
        which all are marked: no other document scores more than the impacts
        at these positions add up to.  Reading ends once that is less than the
        k-th best score, so documents that tie with it are all there.
        """
        filled = (self.bounds[terms + 1] > self.bounds[terms]) & (weights > 0)
        lists = [(self.bounds[t], self.bounds[t + 1], int(w)) for t, w in zip(terms[filled], weights[filled])]
        marked = [np.zeros(end - start + 1, bool) for start, end, _ in lists]
        reached = [0] * len(lists)
        met, score = np.zeros(self.documents, bool), np.zeros(self.documents, np.int64)
        read, step, total = 0, 4 * k, 0
        while lists:
            ahead = np.zeros(self.documents, bool)
            for start, end, _ in lists:
                ahead[self.document[self.best_first[start + read : min(start + read + step, end)]]] = True
            new = np.flatnonzero(ahead & ~met)
            met[new] = True
            total += len(new)
            limit, more = 0, False
            for number, (start, end, weight) in enumerate(lists):
                here = self.document[start:end]
                at = np.searchsorted(here, new)
                at[at == len(here)] = 0
                at = start + at[here[at] == new]
                score[self.document[at]] += weight * self.impact[at]
                marked[number][self.position[at] - start] = True
                reached[number] += int(marked[number][reached[number] :].argmin())
                if start + reached[number] < end:
                    limit += weight * int(self.impact[self.best_first[start + max(reached[number] - 1, 0)]])
                    more = True
            if not more or (total >= k and np.partition(score[met], -k)[-k] > limit):
                break
            read += step
            step *= 2
        found = np.flatnonzero(score)
        return found, score[found], total


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _best_of_queries(documents: DataFrame, queries: list, k: int) -> DataFrame:
    """The best documents of each block, for queries given as (number, text)."""
    texts = ta.as_texts(pa.array([q.text for q in queries], pa.string()))
    words = ta.words(texts, _TERM)
    vocabulary, term = np.unique(words.hash, return_inverse=True)
    size = len(vocabulary)
    wanted = [(q.number, *np.unique(term[words.text == i], return_counts=True)) for i, q in enumerate(queries)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, postings = [], 0, 0

        def block() -> pa.RecordBatch:
            joined = [np.concatenate(x).tobytes() for x in zip(*held)]
            return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in joined], names=list(_PARTS))

        for piece, texts in ta.slices(batches, "text"):
            found = ta.words(texts, _TERM)
            at = np.minimum(np.searchsorted(vocabulary, found.hash), max(size - 1, 0))
            known = np.flatnonzero(vocabulary[at] == found.hash) if size else at[:0]
            pairs, times = np.unique(found.text[known] * size + at[known], return_counts=True)
            ids = piece.column("id")
            named = np.asarray(ids.is_valid())
            places, terms = np.divmod(pairs, max(size, 1))
            held.append((np.asarray(ids.fill_null(0)), named, texts.per_text(found.text), terms.astype(np.int32), (places + documents).astype(np.int32), times.astype(np.int32)))
            documents += len(piece)
            postings += len(pairs)
            if postings > POSTINGS:
                yield block()
                held, documents, postings = [], 0, 0
        if held:
            yield block()

    def parts(row: pa.RecordBatch, index: int) -> list[np.ndarray]:
        kinds = (np.int64, bool, np.int64, np.int32, np.int32, np.int32)
        return [np.frombuffer(row.column(name)[index].as_py(), kind) for name, kind in zip(_PARTS, kinds)]

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for index in range(len(batch)):
                _, _, lengths, terms, _, _ = parts(batch, index)
                totals[:size] += np.bincount(terms, minlength=size)
                totals[size:] += [np.count_nonzero(lengths), lengths.sum()]
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["place", "n"])

    blocks = materialize(documents.mapInArrow(count, ", ".join(f"{name} binary" for name in _PARTS)))
    totals = np.zeros(size + 2, np.int64)
    for place, n in blocks.mapInArrow(statistics, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    texts_with_terms, all_terms = int(totals[size]), int(totals[size + 1])
    weight = np.array([_weight(texts_with_terms, int(n)) for n in totals[:size]], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                ids, named, lengths, terms, places, times = parts(batch, index)
                relative = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * texts_with_terms // max(all_terms, 1)
                kept = named[places]
                lists = ImpactLists(terms[kept], places[kept], times[kept], relative, size)
                rows = [(np.zeros(0, np.int64),) * 3]
                for number, mine, often in wanted:
                    found, score, _ = lists.best(mine, often * weight[mine], k)
                    first = np.lexsort([ids[found], -score])[:k]
                    rows.append((np.full(len(first), number), ids[found[first]], score[first]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names=["number", "id", "score"])

    return blocks.mapInArrow(rank, "number bigint, id bigint, score bigint")


def ranked_documents(
    documents: DataFrame,
    queries: DataFrame,
    id_column: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
    k: int = BEST,
) -> DataFrame:
    """The k documents that score highest for each query: its id, `rank` from 1, the document's id and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  Rare terms weigh more; a document gains from each occurrence
    less than from the one before, and less if it is long (see `_weight` and
    `ImpactLists`).  All arithmetic but the logarithm is in integers, so scores
    don't depend on how the rows are spread.  Equal scores rank by the
    document's id.

    Each task indexes bounded blocks of documents for the queries' terms, and
    finds each query's best ones there; the best of all blocks are the result.
    Queries with no term, or none that a document has, get no rows.  Each row
    of `queries` is a query of its own, also if rows share an id or are equal;
    rows of `documents` are ranked one by one likewise.  A null text has no
    terms.  A document without an id counts in the statistics but isn't
    returned.  Ids of documents are integers.
    """
    spark = documents.sparkSession
    ship_package(spark)
    source = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    asked = materialize(queries.select(F.col(query_id).alias("query"), F.col(text).cast("string").alias("text")).withColumn("number", F.monotonically_increasing_id()))
    rounds = max(1, -(-asked.count() // QUERIES))
    found = None
    for part in range(rounds):
        chosen = asked.where(F.pmod(F.xxhash64("number"), F.lit(rounds)) == part).select("number", "text").collect()
        best = _best_of_queries(source, chosen, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(asked.select("number", "query"), "number").select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_column), "score")


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents under `root` that come closest to each benchmark item."""
    return ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
