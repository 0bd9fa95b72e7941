"""Toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over telling terms: words and word
beginnings whose frequency in toxic and in other examples differs. The nearest
examples by exact cosine vote, each by its closeness. The examples lie in an
inverted index whose postings form blocks with their largest weights, so most
blocks are passed over without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from classlens.llm.groups import fitted_in_task, tidy
from classlens.llm.text_arrays import mixed, text_slices, words_of

#: Telling terms in the index, at most.
TERMS = 4000
#: Least log ratio of a telling term's frequencies in toxic and in other examples.
LEAST_RATIO = 2.0
#: Bytes of a word's beginning that count as a term of their own.
STEM_BYTES = 4
NEIGHBOURS = 15
BLOCK = 64


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all terms: each word and, for longer words, its beginning."""
    words = words_of(data, offsets)
    long = words.end - words.start > STEM_BYTES
    stems = words.spans.of(words.start[long], words.start[long] + STEM_BYTES)
    return np.concatenate([words.text, words.text[long]]), np.concatenate([words.hash, mixed(stems + np.uint64(1))])


def counted(texts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of text and term number once, with its count."""
    pairs, counts = np.unique(texts.astype(np.int64) << 32 | terms, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class ExampleIndex:
    """Labelled examples by term, in blocks with their largest weights."""

    def __init__(self, terms: list[np.ndarray], labels: np.ndarray, ids: np.ndarray):
        """``terms`` holds each example's term hashes, repeats included; ``ids`` names the examples in the evidence."""
        n = len(labels)
        texts = np.repeat(np.arange(n), [len(t) for t in terms])
        self.terms, numbers = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]), return_inverse=True)
        texts, numbers, counts = counted(texts, numbers)
        toxic = labels[texts] == 1
        with_term = np.stack([np.bincount(numbers[~toxic], minlength=len(self.terms)), np.bincount(numbers[toxic], minlength=len(self.terms))])
        share = (with_term + 0.5) / (np.array([n - labels.sum(), labels.sum()]) + 1)[:, None]
        ratio = np.abs(np.log(share[1] / share[0]))
        telling = ratio * np.sqrt(with_term.sum(0)) * (ratio > LEAST_RATIO) * (with_term.sum(0) >= 5)
        best = np.sort(np.argsort(-telling, kind="stable")[:TERMS])
        best = best[telling[best] > 0]
        kept = np.isin(numbers, best)
        texts, numbers, counts = texts[kept], np.searchsorted(best, numbers[kept]), counts[kept]
        self.terms = self.terms[best]
        self.idf = np.log(n / np.maximum(with_term.sum(0)[best], 1)) + 1
        weights = (1 + np.log(counts)) * self.idf[numbers]
        norms = np.sqrt(np.bincount(texts, weights**2, n))

        bare = norms == 0
        self.prior = float((labels.sum() + 1) / (n + 2))
        self.bare_score = float((labels[bare].sum() + self.prior) / (bare.sum() + 1))
        # Examples with the same telling terms go into the same blocks.
        leading = np.full(n, len(best))
        np.minimum.at(leading, texts, numbers)
        place = np.empty(n, np.int64)
        place[np.lexsort([ids, leading])] = np.arange(n)
        self.labels, self.ids = np.empty(n), np.empty(n, np.int64)
        self.labels[place], self.ids[place] = labels, ids

        order = np.lexsort([place[texts], numbers])
        self.example, self.weight = place[texts][order], (weights / norms[texts])[order]
        blocks = numbers[order] * (n // BLOCK + 1) + self.example // BLOCK
        self.block_start = np.flatnonzero(np.diff(blocks, prepend=-1))
        self.block = blocks[self.block_start] % (n // BLOCK + 1)
        self.block_end = np.append(self.block_start[1:], len(blocks))
        self.block_max = np.maximum.reduceat(self.weight, self.block_start) if len(blocks) else np.empty(0)
        self.first = np.searchsorted(blocks[self.block_start] // (n // BLOCK + 1), np.arange(len(best) + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples nearest to a unit vector, nearest first, and their cosines; ties go to the earlier example."""
        entries = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        query = np.repeat(weights, self.first[terms + 1] - self.first[terms])
        bound = np.bincount(self.block[entries], self.block_max[entries] * query)
        blocks = np.argsort(-bound, kind="stable")
        rank = np.empty(len(blocks), np.int64)
        rank[blocks] = np.arange(len(blocks))
        by_rank = np.argsort(rank[self.block[entries]], kind="stable")
        entries, query = entries[by_rank], query[by_rank]
        ranks = rank[self.block[entries]]
        found, cosine, at, step = np.empty(0, np.int64), np.empty(0), 0, 4
        while at < len(blocks) and bound[blocks[at]] > 0 and (len(found) < k or bound[blocks[at]] >= cosine[k - 1] - 1e-12):
            here = slice(*np.searchsorted(ranks, [at, at + step]))
            sizes = self.block_end[entries[here]] - self.block_start[entries[here]]
            posts = np.repeat(self.block_start[entries[here]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            examples, inverse = np.unique(self.example[posts], return_inverse=True)
            found = np.concatenate([found, examples])
            cosine = np.concatenate([cosine, np.bincount(inverse, self.weight[posts] * np.repeat(query[here], sizes))])
            best = np.lexsort([found, -cosine.round(12)])[:k]
            found, cosine, at, step = found[best], cosine[best], at + step, step * 2
        return found, cosine

    def scores(self, texts: np.ndarray, terms: np.ndarray, n_texts: int) -> tuple[np.ndarray, list[list[int]]]:
        """Score and evidence (ids of the nearest examples) of each text, given the text numbers and hashes of all terms."""
        scores, evidence = np.full(n_texts, self.bare_score), [[] for _ in range(n_texts)]
        if not len(self.terms):
            return scores, evidence
        numbers = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[numbers] == terms
        texts, numbers, counts = counted(texts[known], numbers[known])
        weights = (1 + np.log(counts)) * self.idf[numbers]
        cuts = np.flatnonzero(np.diff(texts, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(texts)]):
            vector = weights[start:end]
            found, cosine = self.nearest(numbers[start:end], vector / np.sqrt(vector @ vector))
            votes = cosine**2
            share = (votes @ self.labels[found] + 0.5 * self.prior) / (votes.sum() + 0.5)
            # Mixed neighbourhoods come from chance terms; squared odds bring their scores in line with the labels.
            scores[texts[start]] = share**2 / (share**2 + (1 - share) ** 2)
            evidence[texts[start]] = self.ids[found].tolist()
        return scores, evidence


def fit_toxicity(examples: DataFrame, text: str = "text", label: str = "label", id_column: str = "doc_id") -> ExampleIndex:
    """An index of ``examples``, whose labels are 0 and 1; rows with other labels are left out.

    One task builds the index, so the caller bounds the number of examples.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                texts, found = text_terms(data, offsets)
                order = np.argsort(texts, kind="stable")
                sets = np.split(found[order], np.searchsorted(texts[order], np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())], names=["label", "id", "terms"])

    chosen = examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(id_column).cast("long").alias("id"))

    def fit(examples: pa.Table) -> ExampleIndex:
        examples = examples.sort_by([("id", "ascending"), ("label", "ascending")])
        found = [np.frombuffer(t, np.uint64) for t in examples["terms"].to_pylist()]
        return ExampleIndex(found, examples["label"].to_numpy().astype(np.int64), examples["id"].fill_null(-1).to_numpy())

    index = fitted_in_task(chosen.where("label in (0, 1)").mapInArrow(tidy(terms), "label int, id bigint, terms binary"), fit)
    return index or ExampleIndex([], np.empty(0, np.int64), np.empty(0, np.int64))


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the closeness-weighted share of toxic examples among the nearest, and their ids in ``evidence``.

    Texts without telling terms, null and empty ones among them, get the share
    of toxic examples among those without such terms, and no evidence.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "evidence")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, text):
                scores, evidence = index.scores(*text_terms(data, offsets), part.num_rows)
                columns = [*part.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score", "evidence"])

    return docs.mapInArrow(tidy(run), schema)
