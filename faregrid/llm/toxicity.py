"""Toxicity by compression distance: which of two dictionaries shortens a passage more.

Two zstandard dictionaries are built from labelled text. Both hold the words that ordinary text uses freely; the toxic one
also holds words that toxic text uses far more often than ordinary text does, so many that they reach the toxic texts of
rare languages too. A document is cut into short windows at
white space and each window is compressed with either dictionary. The document's statistic is how many bytes a window the
toxic dictionary saves beyond a calibrated threshold, in the stretch where it saves most.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.calibration import DECISION, Calibration, calibrate

#: A window takes this many bytes and runs on to the end of its last word.
WINDOW = re.compile(rb"\S[\s\S]{0,48}[^\s]{0,200}")
WORD = re.compile(rb"\S+")
#: Both dictionaries take every word that ordinary text has after at least this many different words.
KNOWN = 5
#: Toxic words that each toxic text should have in the dictionary, and texts short of them that a further word must be in.
COVER, SUPPORT = 2, 2
#: Windows of the stretch that a document is judged by, and windows added to its length, so that one match in a line of text isn't all.
STRETCH, SHORT = 256, 5
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 3000
#: Thresholds tried for the bytes that a window must save before it counts.
THRESHOLDS = (1, 2, 3, 4, 5)
#: Cost of a clean document's false alarm against a missed toxic document, as shares of their classes.
FALSE_COST = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries' content, the window threshold and the score curve."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    curve: Calibration


def _compressor(content: bytes):
    reach = max(17, (len(content) + 4096).bit_length())  # matches may lie anywhere in the dictionary
    parameters = zstandard.ZstdCompressionParameters(
        window_log=reach, hash_log=reach - 2, chain_log=reach - 2, search_log=5, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_BTLAZY2, write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary).compress


def saved_bytes(model: ToxicityModel, texts: Iterable[str | None]) -> Iterator[list[int]]:
    """For each text, the bytes by which the toxic dictionary shortens each of its windows."""
    toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
    for text in texts:
        windows = WINDOW.findall((text or "").lower().encode())
        yield [len(ordinary(w)) - len(toxic(w)) for w in windows]


def _density(saved: list[int], threshold: int) -> float:
    """Bytes saved beyond the threshold per window, in the stretch of at most ``STRETCH`` windows that has most.

    Chance matches thus don't add up in long texts, and a toxic passage isn't diluted by what surrounds it. Windows below the
    threshold only order documents without any above it.
    """
    if not saved:
        return 0.0
    total = np.cumsum([0, *(max(0, s - threshold) for s in saved)])
    width = min(len(saved), STRETCH)
    return float((total[width:] - total[:-width]).max() / (width + SHORT) + 0.001 * max(saved))


def _contexts(texts: Iterable[str]) -> dict[bytes, int]:
    """Of each word, the number of different words before it; copies of a text add nothing."""
    seen: dict[bytes, set[bytes]] = defaultdict(set)
    for text in set(texts):
        words = WORD.findall(text.lower().encode())
        for before, word in zip([b"", *words], words):
            seen[word.strip(b".,;:!?")].add(before)
    return {word: len(before) for word, before in seen.items() if word}


def _covering(words: set[bytes], texts: Iterable[str]) -> list[bytes]:
    """Those of ``words`` that give each text ``COVER`` of them, the most needed last; copies of a text add nothing."""
    texts, holders = list(dict.fromkeys(texts)), defaultdict(list)
    for i, text in enumerate(texts):
        for word in words & {w.strip(b".,;:!?") for w in WORD.findall(text.lower().encode())}:
            holders[word].append(i)
    missing, chosen = np.full(len(texts), COVER), []
    needed = lambda word: int((missing[holders[word]] > 0).sum())
    queue = [(-needed(word), word) for word in holders]
    heapq.heapify(queue)
    while queue:
        before, word = heapq.heappop(queue)
        now = needed(word)
        if now < SUPPORT:
            continue
        if now < -before:  # others have met part of the need since
            heapq.heappush(queue, (-now, word))
            continue
        chosen.append(word)
        missing[holders[word]] -= 1
    return chosen[::-1]


def fit_texts(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Fit on texts of both classes: two thirds build the dictionaries, the rest sets threshold and curve."""
    cut = lambda texts: (texts[:-(len(texts) // 3) or None], texts[-(len(texts) // 3) or len(texts):])
    (toxic, toxic_held), (ordinary, ordinary_held) = cut(toxic), cut(ordinary)
    bad, good = _contexts(toxic), _contexts(ordinary)
    n_bad, n_good = sum(bad.values()) or 1, sum(good.values()) or 1
    typical = _covering({w for w, n in bad.items() if n >= SUPPORT and n / n_bad > 8 * (good.get(w, 0) + 1) / n_good}, toxic)
    common = sorted((w for w, n in good.items() if n >= KNOWN), key=lambda w: (good[w], w))
    shared, own = b" " + b" ".join(common) + b" ", b" " + b" ".join(typical) + b" "
    # Toxic words come last, where matches cost least. Padding keeps the shared words equally far back in both dictionaries.
    model = ToxicityModel(shared + own, shared + b"\x01" * len(own), THRESHOLDS[0], Calibration(0.0, 1.0))
    saved, labels = list(saved_bytes(model, toxic_held + ordinary_held)), np.arange(len(toxic_held + ordinary_held)) < len(toxic_held)
    best = (-np.inf, model.threshold, model.curve)
    for threshold in THRESHOLDS:
        values = np.array([_density(s, threshold) for s in saved])
        curve = calibrate(values, labels, false_cost=FALSE_COST)
        hits = values >= curve.cutoff
        gain = hits[labels].mean() - FALSE_COST * hits[~labels].mean() if labels.any() and not labels.all() else 0.0
        best = max(best, (gain, threshold, curve), key=lambda x: x[0])
    return ToxicityModel(model.toxic, model.ordinary, best[1], best[2])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; rows with null in either are ignored, so are labels without a document.
    The sampled ids are few by that bound, so they are broadcast and the texts aren't shuffled.
    """
    known = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    pick = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = F.broadcast(pick(1).unionByName(pick(0)))
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (hash((r.doc_id, 7)), r.doc_id))
    return fit_texts([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0])


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text in ``column``, which replaces a column of that name.

    All other columns and repeated rows stay. A null or empty text has no windows and gets the lowest score.
    """
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series(model.curve.score([_density(s, model.threshold) for s in saved_bytes(model, texts)]), dtype=float)

    return docs.withColumn(column, score(F.col("text")))


def is_toxic(score: Column) -> Column:
    """Whether a score is at or above the decision level."""
    return score >= DECISION
