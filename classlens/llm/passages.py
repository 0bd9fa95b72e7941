"""Passages that documents share, exact or lightly edited, found by chaining seeds.

Runs of a few words (seeds) are picked from every text by their hashes, so that
equal passages give equal seeds. Each repeated seed links its documents to the
first one that has it. The seeds that two linked documents share are chained in
order, a gap between them costing its length, and each chain is aligned into
passages. Pieces of a passage in several documents can hide one that has all of
it. So each run of words that starts with a picked seed and is nearly as long
as a passage links its documents too, where the passages found by then leave
some of its words out. Edited passages may have no such run. So three seeds
that make the shortest passage link the documents that have them in that order
and about as far apart, wherever one of them lies outside all passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.llm.groups import key_groups, stored, tidy, whole_groups
from classlens.llm.text_arrays import RunningHash, text_slices, words_of

SEED_WORDS = 5
#: Of so many seeds in a row, the one with the smallest hash is picked.
WINDOW = 12
#: Passages of this length are found; their outermost words can lie outside the picked seeds.
MIN_WORDS = 50
#: Words that the picked seeds of such a passage span at least.
LEAST_SPAN = MIN_WORDS - 2 * (WINDOW - 1)
#: Every passage holds a run of this length that starts with one of its picked seeds.
RUN_WORDS = MIN_WORDS - (WINDOW - 1)
#: Words without a shared seed that a passage may hold in one place.
MAX_GAP = 40
#: Least share of a passage's words that lie in shared seeds or in gaps as long as their counterpart.
LEAST_ALIGNED = 0.8
#: Cost of a gap word, against a gain of one for each word of a seed.
GAP_COST = 0.25
#: Words from one seed to the next that count as lined up.
FREE_STEP = SEED_WORDS + WINDOW
#: Words from the first to the last of three seeds that are a passage: further apart, too few words between them line up.
TRIPLE_STEPS = LEAST_SPAN - SEED_WORDS, int((2 * FREE_STEP + (1 - LEAST_ALIGNED) * SEED_WORDS) / LEAST_ALIGNED)
#: By so many words can these steps differ between two texts.
TRIPLE_SLACK = int((1 - LEAST_ALIGNED) * (TRIPLE_STEPS[1] + SEED_WORDS))


def picked(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions whose hash is the smallest in some window of ``window`` neighbours."""
    if len(hashes) <= window:
        return np.arange(len(hashes))
    n = len(hashes) - window + 1
    least = hashes[:n].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i : i + n], out=least)
    chosen = np.zeros(len(hashes), bool)
    for i in range(window):
        chosen[i : i + n] |= hashes[i : i + n] == least
    return np.flatnonzero(chosen)


def chains_of(own: list[int], other: list[int]) -> Iterator[list[int]]:
    """Indexes of the seeds of each chain, in which both positions rise, the best chain first; no seed is in two.

    ``own`` is in ascending order. A Fenwick tree over the other positions
    holds the best chain that ends up to each, with gap costs counted from the
    origin, so that one look-up finds the best predecessor.
    """
    places = {p: i + 1 for i, p in enumerate(sorted(set(other)))}
    size = len(places) + 1
    tree = [(-1e18, -1)] * size
    back, totals = [], []
    waiting: list[tuple[int, tuple[float, int]]] = []
    for i, (a, b) in enumerate(zip(own, other)):
        if waiting and own[i - 1] != a:
            for place, entry in waiting:
                while place < size:
                    if entry > tree[place]:
                        tree[place] = entry
                    place += place & -place
            waiting = []
        place, before = places[b] - 1, (0.0, -1)
        from_start = GAP_COST * (a + b) / 2
        while place:
            if tree[place][0] - from_start > before[0]:
                before = (tree[place][0] - from_start, tree[place][1])
            place -= place & -place
        total = before[0] + SEED_WORDS
        back.append(before[1])
        totals.append(total)
        waiting.append((places[b], (total + from_start, i)))
    free = [True] * len(own)
    for at in sorted(range(len(own)), key=totals.__getitem__, reverse=True):
        chain = []
        while at >= 0 and free[at]:
            free[at] = False
            chain.append(at)
            at = back[at]
        if len(chain) > 1:
            yield chain[::-1]


def aligned(own: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Passages along a chain: indexes of their first and last seed, and the share of words that line up.

    A stretch in which too few words line up is split where it loses most of
    them, and both sides are tried again.
    """
    step, shift = np.diff(own), np.diff(other)
    lost = np.abs(step - shift) + np.maximum(step - FREE_STEP, 0)
    cuts = np.flatnonzero((step > MAX_GAP + SEED_WORDS) | (shift > MAX_GAP + SEED_WORDS))
    waiting = list(zip([0, *(cuts + 1)], [*cuts, len(own) - 1]))
    while waiting:
        first, last = waiting.pop()
        length = int(own[last] - own[first]) + SEED_WORDS
        if length < LEAST_SPAN:
            continue
        share = 1 - float(lost[first:last].sum()) / length
        if share >= LEAST_ALIGNED:
            yield first, last, share
        else:
            cut = first + int(lost[first:last].argmax())
            waiting += [(first, cut), (cut + 1, last)]


def passages_of(own: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """All passages that a text shares with another, given the positions of their shared seeds: start and end in both texts, and the share of words that line up.

    Seeds that end up in no passage are chained again without the others.
    """
    while len(own) and own[-1] - own[0] + SEED_WORDS >= LEAST_SPAN:
        straight = (np.diff(own) > 0).all() and (own - other == own[0] - other[0]).all()
        rest = np.ones(len(own), bool)
        for chain in [range(len(own))] if straight else chains_of(own.tolist(), other.tolist()):
            chain = np.array(chain)
            for first, last, share in aligned(own[chain], other[chain]):
                a, b = chain[first], chain[last]
                yield int(own[a]), int(own[b]) + SEED_WORDS, int(other[a]), int(other[b]) + SEED_WORDS, share
                rest[chain[first : last + 1]] = False
        if rest.all():
            return
        own, other = own[rest], other[rest]


def passages_with_runs(own: np.ndarray, other: np.ndarray, run: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Like ``passages_of``, where some seeds (``run``) start an equal run of words in both texts.

    Only passages that such a run touches count. Equal runs that follow on each other are one; those that no passage covers are passages of their own.
    """
    if not run.any():
        yield from passages_of(own, other)
        return
    places, shifts = own[run], (own - other)[run]
    order = np.lexsort((places, shifts))
    places, shifts = places[order], shifts[order]
    breaks = (np.diff(shifts) != 0) | (np.diff(places) > RUN_WORDS)
    starts, lasts, shifts = places[np.append(True, breaks)], places[np.append(breaks, True)], shifts[np.append(True, breaks)]

    # No picked seed needs to start in the last run's words, so some of its seeds are added.
    inside = lasts[:, None] + np.append(np.arange(WINDOW, RUN_WORDS - SEED_WORDS, WINDOW), RUN_WORDS - SEED_WORDS)
    own, other = np.append(own, inside), np.append(other, inside - shifts[:, None])
    seeds = np.unique(own << 32 | other)
    ends = lasts + RUN_WORDS
    found = [p for p in passages_of(seeds >> 32, seeds & 0xFFFFFFFF) if ((starts < p[1]) & (ends > p[0])).any()]
    yield from found
    alone = sorted(run for run in zip(starts.tolist(), ends.tolist(), shifts.tolist()) if not any(a <= run[0] and run[1] <= b for a, b, *_ in found))
    for start, end, shift in fewest_spans(alone):
        yield start, end, start - shift, end - shift, 1.0


def fewest_spans(spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Few of the given spans (start, end, anything), sorted by start, that together cover as much as all; text with a short period has many."""
    covered, best = -1, None
    for span in spans:
        if best and span[0] > covered:
            yield best
            covered, best = best[1], None
        if span[1] > (best[1] if best else covered):
            best = span
    if best:
        yield best


def needed_runs(text: np.ndarray, run: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the given runs of ``RUN_WORDS`` words are needed to cover what all of them cover.

    A run that repeats itself over and over in one text, as in a phrase said
    many times, is needed only about once for each of its lengths.
    """
    needed = np.ones(len(run), bool)
    order = np.lexsort((start, run, text))
    new = (run[order][1:] != run[order][:-1]) | (text[order][1:] != text[order][:-1])
    firsts = np.flatnonzero(np.append(True, new))
    sizes = np.diff(np.append(firsts, len(order)))
    for first, size in zip(firsts[sizes > 2], sizes[sizes > 2]):
        places = order[first : first + size]
        last = start[places[0]]
        for here, after in zip(places[1:-1], places[2:]):
            if start[after] <= last + RUN_WORDS:
                needed[here] = False
            else:
                last = start[here]
    return needed


def repeats_inside(text: np.ndarray, seed: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of a text's seeds have an equal one less than ``WINDOW`` words before and another as close behind.

    A phrase said over and over has many. All of them lead to one place of a
    source, where a chain can use only one, so the outer two are enough.
    """
    inside = np.zeros(len(seed), bool)
    order = np.lexsort((start, seed, text))
    text, seed, start = text[order], seed[order], start[order]
    near = (text[1:] == text[:-1]) & (seed[1:] == seed[:-1]) & (start[1:] - start[:-1] < WINDOW)
    inside[order[1:-1]] = near[1:] & near[:-1]
    return inside


def passages_of_document(source: np.ndarray, own: np.ndarray, other: np.ndarray, run: np.ndarray) -> Iterator[tuple[int, int, int, int, int, float]]:
    """A document's passages with all its sources: the source and what ``passages_with_runs`` gives.

    The links are sorted by source. The source with most of them comes first;
    a further passage counts only if it covers a shared seed that those before
    it do not, so that a document much like many others isn't told so by each.
    """
    own, other = own.astype(np.int64), other.astype(np.int64)
    starts = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
    ends = np.append(starts[1:], len(source))
    starts, ends = starts[(many := (ends - starts > 1) | np.maximum.reduceat(run, starts))], ends[many]
    seen = np.zeros(int(own.max()) + RUN_WORDS + 1, bool)
    for at in np.argsort(starts - ends, kind="stable"):
        here = slice(starts[at], ends[at])
        new = ~(seen[own[here]] & seen[own[here] + SEED_WORDS - 1]) | run[here]
        if not new.any():
            continue
        for first, end, *rest in passages_with_runs(own[here], other[here], run[here]):
            seeds = own[here][new]
            inside = seeds[(seeds >= first) & (seeds < end)]
            if not (seen[inside] & seen[np.minimum(inside + SEED_WORDS, end) - 1]).all():
                yield int(source[here.start]), first, end, *rest
                seen[first:end] = True


def uncovered_runs(place: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which runs of ``RUN_WORDS`` words, given by their first word, no passage covers, alone or with those that it touches.

    A passage ends with its last picked seed, so it can end a little before the last run in it.
    """
    stretches: list[list[int]] = []
    for first, end in sorted(spans):
        if stretches and first <= stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], end)
        else:
            stretches.append([first, end])
    firsts, ends = np.array([[-1, -1], *stretches], np.int64).T
    return place + RUN_WORDS >= ends[np.searchsorted(firsts, place, "right") - 1] + WINDOW


def seed_triples(doc: np.ndarray, place: np.ndarray, wanted: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of all three seeds in a row, neighbours or not, of which the outer two start ``least`` to ``most`` words apart and one at least is wanted.

    The seeds are sorted by document and place.
    """
    at = np.cumsum(np.append(0, doc[1:] != doc[:-1])) << 32 | place
    low, high = np.searchsorted(at, at + least), np.searchsorted(at, at + most, "right")
    first = np.repeat(np.arange(len(at)), high - low)
    last = np.arange(len(first)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
    before = np.append(0, np.cumsum(wanted))
    some = before[last + 1] > before[first]
    first, last = first[some], last[some]
    inner = last - first - 1
    middle = np.arange(inner.sum()) + np.repeat(first + 1 - np.cumsum(inner) + inner, inner)
    first, last = np.repeat(first, inner), np.repeat(last, inner)
    some = (wanted[first] | wanted[middle] | wanted[last]) & (at[middle] > at[first]) & (at[middle] < at[last])
    return first[some], middle[some], last[some]


def thinned(text: np.ndarray, seed: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which seeds stay if of those that are equal and close together only one is kept for each ``WINDOW`` words from the first, and the last."""
    order = np.lexsort((start, seed, text))
    text, seed, start = text[order], seed[order], start[order]
    new = np.append(True, (text[1:] != text[:-1]) | (seed[1:] != seed[:-1]) | (start[1:] - start[:-1] >= WINDOW))[: len(start)]
    step = (start - start[np.maximum.accumulate(np.where(new, np.arange(len(start)), 0))]) // WINDOW
    keep = np.zeros(len(start), bool)
    keep[order] = new | np.append(new[1:], True)[: len(start)] | (np.diff(step, prepend=0) != 0)
    return keep


def inside_stretches(doc: np.ndarray, place: np.ndarray, of: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which seeds lie whole in a stretch of their document; stretches (``of``, ``first``, ``end``) are sorted and apart."""
    if not len(of):
        return np.zeros(len(doc), bool)
    docs = np.unique(np.append(doc, of))
    at = np.searchsorted(np.searchsorted(docs, of) << 32 | first, np.searchsorted(docs, doc) << 32 | place, "right") - 1
    return (at >= 0) & (of[at] == doc) & (place + SEED_WORDS <= end[at])


def with_triples(seeds: DataFrame, least: int, most: int) -> DataFrame:
    """The seed triples of each document: ``a``, ``b`` and ``c``, where the first one starts (``place``), the steps to the others, and which are ``wanted``.

    ``seeds`` has the columns doc, place, seed and wanted. Rows without a seed
    are stretches from ``place`` to ``end`` whose seeds are not wanted.
    """
    names = ["a", "b", "c", "doc", "place", "step", "next_step", "wanted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["doc"]):
            rows, stretches = rows.filter(pc.is_valid(rows["seed"])), rows.filter(pc.is_null(rows["seed"]))
            doc, place, seed, wanted = (rows[c].to_numpy() for c in ("doc", "place", "seed", "wanted"))
            wanted = wanted & ~inside_stretches(doc, place, *(stretches[c].to_numpy() for c in ("doc", "place", "end")))
            keep = thinned(doc, seed, place)
            doc, place, seed, wanted = doc[keep], place[keep].astype(np.int64), seed[keep], wanted[keep]
            a, b, c = seed_triples(doc, place, wanted, least, most)
            which = wanted[a] + 2 * wanted[b] + 4 * wanted[c]
            columns = [seed[a], seed[b], seed[c], doc[a], place[a], place[b] - place[a], place[c] - place[b], which]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    dealt = seeds.select("doc", "place", "seed", "wanted", "end").repartition("doc").sortWithinPartitions("doc", "place")
    return dealt.mapInArrow(tidy(run), ", ".join(f"{n} bigint" for n in names))


def triple_links(repeated: DataFrame, spans: DataFrame) -> DataFrame:
    """Links between the seeds of edited passages that ``spans`` (``doc``, ``first_word``, ``end_word``) leave out and an earlier document that has them.

    Whoever has such a passage has its triples, so each triple needs only the
    first document for each pair of steps. ``repeated`` has all places of the
    seeds that several documents share, and the first document with each.
    """
    later = repeated.where("doc <> source").select("doc", "place", "seed", F.lit(True).alias("wanted"), F.lit(None).cast("int").alias("end"))
    found = spans.select("doc", F.col("first_word").cast("int").alias("place"), F.lit(None).cast("long").alias("seed"), F.lit(False).alias("wanted"), F.col("end_word").cast("int").alias("end"))
    lost = sum(F.greatest(F.col(c) - FREE_STEP, F.lit(0)) for c in ("step", "next_step"))
    allowed = (F.col("step") + F.col("next_step") + SEED_WORDS) * (1 - LEAST_ALIGNED) + 1e-9
    missing = stored(with_triples(later.unionByName(found), *TRIPLE_STEPS).where(lost <= allowed), "open-triples")

    # Only documents with these seeds can be their sources.
    key = ["a", "b", "c"]
    keys = stored(missing.groupBy(key).agg(F.bit_or("wanted").alias("wanted")), "triple-keys")
    of_keys = F.array(*[F.struct(F.col(c).alias("seed"), (F.col("wanted").bitwiseAND(1 << i) > 0).alias("wanted")) for i, c in enumerate(key)])
    seeds = keys.select(F.explode(of_keys).alias("of")).groupBy("of.seed").agg(F.max("of.wanted").alias("wanted"))
    least, most = TRIPLE_STEPS[0] - TRIPLE_SLACK, TRIPLE_STEPS[1] + TRIPLE_SLACK
    everywhere = with_triples(repeated.join(seeds, "seed").withColumn("end", F.lit(None).cast("int")), least, most)
    # No steps that ``fits`` accepts lose more words than this.
    everywhere = everywhere.where((lost <= TRIPLE_SLACK) & (lost <= allowed / LEAST_ALIGNED + 1e-6)).join(keys, key, "left_semi")
    firsts = everywhere.groupBy(*key, "step", "next_step").agg(F.min(F.struct("doc", "place")).alias("at"))
    holders = firsts.groupBy(key).agg(F.collect_list(F.struct("at.doc", "at.place", "step", "next_step")).alias("holders"))

    def fits(holder: Column) -> Column:
        shifted = F.abs(holder["step"] - F.col("step")) + F.abs(holder["next_step"] - F.col("next_step"))
        return (holder["doc"] < F.col("doc")) & (lost + shifted <= allowed)

    found = missing.join(holders, key).withColumn("at", F.array_min(F.filter("holders", fits))).where("at is not null")
    steps = [(F.lit(0), F.lit(0)), (F.col("step"), F.col("at.step")), (F.col("step") + F.col("next_step"), F.col("at.step") + F.col("at.next_step"))]
    places = F.array(*[F.struct((F.col("place") + own).cast("int").alias("place"), (F.col("at.place") + other).cast("int").alias("source_place")) for own, other in steps])
    return found.select("doc", F.col("at.doc").alias("source"), F.explode(places).alias("seed")).select("doc", "source", "seed.*").distinct()


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of about 50 words or more that an earlier document has too, one row for each.

    ``first_word`` and ``end_word`` number the document's words from 0 (the end
    is exclusive), ``source_*`` say where the document with the smallest id has
    the passage, and ``aligned`` is the share of words that line up. A passage
    whose pieces other documents have too can have rows for those as well. Case and
    punctuation don't count. The outermost words of a passage can be missing.
    Repetitions within a document are left alone. Rows with the same id count
    as one document; rows without an id, and null, empty or short texts, have
    no passages.

    A seed that many documents share costs one row for each, since all are
    linked to one document and not to each other. A document's seeds are looked
    up in other documents only for repeated runs that no passage covers yet.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                words = words_of(data, offsets)
                first, hashes = words.shingles(SEED_WORDS)
                chosen = picked(hashes)
                texts = words.text[first[chosen]]
                begins = np.searchsorted(words.text, np.arange(len(offsets) - 1))
                places = (first[chosen] - begins[texts]).astype(np.int32)
                starts, ends = first[chosen], first[chosen] + RUN_WORDS
                whole = words.text[np.minimum(ends, len(words.text)) - 1] == texts
                whole &= ends <= len(words.text)
                runs = np.zeros(len(starts), np.uint64)
                runs[whole] = RunningHash(words.hash).of(starts[whole], ends[whole])
                whole[whole] = needed_runs(texts[whole], runs[whole], starts[whole])
                columns = [pa.array(hashes[chosen].view(np.int64)), part.column(0).take(pa.array(texts)), pa.array(places), pa.array(runs.view(np.int64), mask=~whole)]
                useful = whole | ~repeats_inside(texts, hashes[chosen], starts)
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc", "place", "run"]).filter(pa.array(useful))

    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    found = texts.mapInArrow(tidy(seeds), "seed bigint, doc bigint, place int, run bigint").repartition("seed")

    # Equal runs start with equal seeds, so one shuffle brings together the holders of a seed and those of its runs.
    first, with_run = F.min(F.struct("doc", "place")), Window.partitionBy("seed", "run")
    repeated = found.select("*", first.over(Window.partitionBy("seed")).alias("first"), F.max("doc").over(Window.partitionBy("seed")).alias("last"))
    repeated = repeated.where("first.doc < last").withColumn("of_run", F.when(F.col("run").isNotNull(), first.over(with_run)))
    repeated = repeated.withColumn("of_run", F.when(F.col("of_run.doc") != F.col("doc"), F.col("of_run")))
    of_run = [F.col("of_run.doc").alias("run_source"), F.col("of_run.place").alias("run_source_place")]
    repeated = stored(repeated.select("seed", "doc", "place", F.col("first.doc").alias("source"), F.col("first.place").alias("source_place"), *of_run), "shared-seeds")
    link = ["doc", "source", "place", "source_place"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if n == "aligned" else pa.int64()) for n, c in zip(names, zip(*rows))], names=names)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for group in key_groups(batches, ["doc"]):
            doc, links = group["doc"][0].as_py(), [group[c].to_numpy() for c in ("source", "place", "source_place", "run")]
            passages = [(doc, a, b, source, c, d, share) for source, a, b, c, d, share in passages_of_document(*links)]
            rows += passages
            runs = group.filter(pc.is_valid(group["run_source"]))
            if runs.num_rows:
                runs = runs.filter(pa.array(uncovered_runs(runs["place"].to_numpy(), [p[1:3] for p in passages])))
                rows += [(doc, a, None, source, c, None, None) for a, source, c in zip(*(runs[c].to_pylist() for c in ("place", "run_source", "run_source_place")))]
            if len(rows) > 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    names = [id_column, "first_word", "end_word", "source_id", "source_first_word", "source_end_word", "aligned"]
    schema = ", ".join(f"`{n}` {'double' if n == 'aligned' else 'bigint'}" for n in names)

    def chain(links: DataFrame) -> DataFrame:
        """The passages along the links; and, without an end, the runs with a source of their own (``run_source``) that no passage covers."""
        for column in {"run_source", "run_source_place"} - {*links.columns}:
            links = links.withColumn(column, F.lit(None).cast("long"))
        dealt = links.repartition("doc").sortWithinPartitions("doc", "source", "place", "source_place")
        return dealt.mapInArrow(tidy(chained), schema)

    linked = repeated.where("doc <> source").select(*link, F.lit(False).alias("run"), "run_source", "run_source_place")
    by_seed = stored(chain(linked), "seed-passages")

    # Only runs that these passages don't cover need a look at the seeds of their own source.
    missed = by_seed.where("end_word is null").select(F.col(id_column).alias("doc"), F.col("source_id").alias("source"), F.col("first_word").cast("int").alias("place"), F.col("source_first_word").cast("int").alias("source_place"))
    by_seed = by_seed.where("end_word is not null")
    pairs = missed.select("doc", "source").distinct()
    places = repeated.join(pairs.select(F.col("source").alias("doc")).distinct(), "doc").groupBy(F.col("doc").alias("source"), "seed").agg(F.min("place").alias("source_place"))
    hidden = pairs.join(repeated.select("doc", "seed", "place"), "doc").join(places, ["source", "seed"]).select(*link, F.lit(False).alias("run"))
    by_run = stored(chain(hidden.unionByName(missed.withColumn("run", F.lit(True)))), "run-passages")

    exact = by_seed.unionByName(by_run)
    spans = joined_spans(exact.select(F.col(id_column).alias("doc"), "first_word", "end_word"), "doc")
    return exact.unionByName(chain(triple_links(repeated, spans).withColumn("run", F.lit(False))))


def joined_spans(spans: DataFrame, key: str) -> DataFrame:
    """The stretches of each ``key`` that its spans (``first_word``, ``end_word``) cover together."""
    order = Window.partitionBy(key).orderBy("first_word", "end_word")
    before = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("__new", F.when(F.col("first_word") <= before, 0).otherwise(1))
    numbered = starts.withColumn("__stretch", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "__stretch").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")).drop("__stretch")


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; the other columns and all rows stay."""
    spans = passages.groupBy(id_column).agg(F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias("__spans"))
    joined = docs.join(spans, id_column, "left").select(*docs.columns, "__spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text)
            untouched = pc.is_null(batch["__spans"])
            yield pa.RecordBatch.from_arrays(batch.filter(untouched).columns[:-1], names=batch.schema.names[:-1])
            changed = batch.filter(pc.invert(untouched))
            for part, data, offsets in text_slices(changed, text) if changed.num_rows else ():
                words = words_of(data, offsets)
                begins = np.searchsorted(words.text, np.arange(len(offsets)))
                texts = []
                for i, spans in enumerate(part.column(part.num_columns - 1).to_pylist()):
                    keep = np.ones(offsets[i + 1] - offsets[i], bool)
                    for span in spans:
                        first, last = begins[i] + span["first_word"], min(begins[i] + span["end_word"], begins[i + 1]) - 1
                        if first <= last:
                            keep[words.start[first] - offsets[i] : words.end[last] - offsets[i]] = False
                    texts.append(data[offsets[i] : offsets[i + 1]][keep].tobytes().decode("utf-8", "replace"))
                columns = [*part.columns[:-1]]
                columns[place] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    # All rows take this way: a branch of their own for those without passages would shuffle every text twice.
    return joined.mapInArrow(tidy(cut), docs.schema)
