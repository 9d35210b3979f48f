"""Score texts for toxicity with a factorization machine over hashed terms.

A term is a word without punctuation, in lower case, hashed to one of
``BUCKETS`` numbers; what counts is which terms a text has.  Besides a weight per
term the model has a short vector per term, and the product of two terms'
vectors is the weight of their meeting in one text: an insult next to the
mention of a group can weigh more than the two apart.

The model is fitted on a bounded sample of labelled texts; scoring reads every
text whole, spread over the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.shipping import ship_package
from adrecon.llm.words import BLANKS_AND_PUNCTUATION, chunks, word_hashes

BUCKETS = 1 << 18
FACTORS = 4
SAMPLE_ROWS = 20_000
# A term gets a weight if its labelled texts are toxic more or less often than
# all texts are, by so many standard deviations.
MIN_LEAN = 4.0
# So do both terms of a pair, whatever they do alone, if the texts where they meet
# are toxic more or less often than the terms chosen so far explain.  There are
# many pairs, so more is asked of them; they are sought among the terms that most
# texts have.
MIN_PAIR_LEAN = 8.0
MIN_PAIR_TEXTS = 10
COMMON_TERMS = 2000
EPOCHS = 12
BATCH = 128
STEP = 0.1
SHRINK = 1e-4


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text in one array, and where each text's
    terms begin in it, with the total number at the end."""
    hashes, begins = word_hashes(texts, BLANKS_AND_PUNCTUATION)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(begins))
    found = np.unique(owner * BUCKETS + (hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
    return found % BUCKETS, np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.int64) * BUCKETS)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of each text's rows of ``values``; 0 for a text without terms."""
    padded = np.concatenate((values, np.zeros((1, *values.shape[1:]), dtype=values.dtype)))
    sums = np.add.reduceat(padded, begins[:-1])
    sums[np.diff(begins) == 0] = 0
    return sums


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # by term
    factors: np.ndarray  # by term and factor

    def margins(self, terms: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.factors[terms]
        totals = _sums(vectors, begins)
        pairs = (totals**2 - _sums(vectors**2, begins)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[terms], begins) + pairs, totals

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Between 0 and 1, higher for a toxic text."""
        return _logistic(self.margins(*text_terms(texts))[0])


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _rows(terms: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of some texts, and where each begins, as in ``text_terms``."""
    found = [terms[begins[row] : begins[row + 1]] for row in rows.tolist()]
    return np.concatenate(found), np.concatenate(([0], np.cumsum([len(part) for part in found])))


def _telling_pairs(
    terms: np.ndarray, begins: np.ndarray, labels: np.ndarray, model: FactorizationMachine, counts: np.ndarray, spread: float
) -> np.ndarray:
    """Common terms of which two together lean by ``MIN_PAIR_LEAN`` in what the
    model leaves open of the labels."""
    common = np.argsort(-counts, kind="stable")[: min(COMMON_TERMS, np.count_nonzero(counts))]
    number = np.full(BUCKETS, -1, dtype=np.int32)
    number[common] = np.arange(len(common))
    met = np.zeros((len(common), len(common)), dtype=np.float32)
    lean = np.zeros_like(met)
    for start in range(0, len(labels), 500):
        rows = np.arange(start, min(start + 500, len(labels)))
        part, part_begins = _rows(terms, begins, rows)
        places = number[part]
        has = np.zeros((len(rows), len(common)), dtype=np.float32)
        has[np.repeat(np.arange(len(rows)), np.diff(part_begins))[places >= 0], places[places >= 0]] = 1
        errors = labels[rows] - _logistic(model.margins(part, part_begins)[0])
        met += has.T @ has
        has_errors = has * errors[:, None].astype(np.float32)
        lean += has.T @ has_errors
    telling = (met >= MIN_PAIR_TEXTS) & (np.abs(lean) > MIN_PAIR_LEAN * spread * np.sqrt(met))
    np.fill_diagonal(telling, False)
    return common[telling.any(axis=1)]


def fit(terms: np.ndarray, begins: np.ndarray, labels: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Fit on the terms that lean by themselves, and go on with more terms if
    pairs of them explain what those leave open.  Terms and begins are as
    ``text_terms`` returns them."""
    blank = FactorizationMachine(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    if len(labels) == 0:
        return blank
    share = (labels.sum() + 1) / (len(labels) + 2)
    blank.bias = float(np.log(share / (1 - share)))
    spread = np.sqrt(share * (1 - share))
    counts = np.bincount(terms, minlength=BUCKETS)
    toxic = np.bincount(_rows(terms, begins, np.flatnonzero(labels))[0], minlength=BUCKETS) if labels.any() else np.zeros(BUCKETS)
    known = np.flatnonzero(np.abs(toxic - counts * share) > MIN_LEAN * spread * np.sqrt(counts))
    model = _fit_known(terms, begins, labels, known, blank, seed)
    paired = np.setdiff1d(_telling_pairs(terms, begins, labels, model, counts, spread), known)
    return _fit_known(terms, begins, labels, np.union1d(known, paired), model, seed) if len(paired) else model


def _fit_known(
    terms: np.ndarray, begins: np.ndarray, labels: np.ndarray, known: np.ndarray, begun: FactorizationMachine, seed: int
) -> FactorizationMachine:
    """Fit the ``known`` terms, from where ``begun`` has them, by stochastic
    gradient steps with a step size per parameter; all others stay at zero."""
    number = np.full(BUCKETS, -1, dtype=np.int32)
    number[known] = np.arange(len(known))
    places = number[terms]
    begins = np.concatenate(([0], np.cumsum(places >= 0)))[begins]
    terms = places[places >= 0]
    rng = np.random.default_rng(seed)
    small = FactorizationMachine(begun.bias, begun.weights[known], begun.factors[known] + rng.normal(0, 0.01, (len(known), FACTORS)))
    seen_weights, seen_factors = np.full(len(known), 1e-6), np.full((len(known), FACTORS), 1e-6)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            found, batch_begins = _rows(terms, begins, batch)
            sizes = np.diff(batch_begins)
            margins, totals = small.margins(found, batch_begins)
            error = np.repeat(_logistic(margins) - labels[batch], sizes)
            used, place = np.unique(found, return_inverse=True)
            slope = np.bincount(place, error, len(used)) + SHRINK * small.weights[used]
            seen_weights[used] += slope**2
            small.weights[used] -= STEP * slope / np.sqrt(seen_weights[used])
            pull = error[:, None] * (np.repeat(totals, sizes, axis=0) - small.factors[found])
            for k in range(FACTORS):
                slope = np.bincount(place, pull[:, k], len(used)) + SHRINK * small.factors[used, k]
                seen_factors[used, k] += slope**2
                small.factors[used, k] -= STEP / 10 * slope / np.sqrt(seen_factors[used, k])
    model = FactorizationMachine(small.bias, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    model.weights[known], model.factors[known] = small.weights, small.factors
    return model


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = SAMPLE_ROWS
) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their
    key.  Rows with a null key or label are left out; without labels every
    text scores one half."""
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    chosen = chosen.select(F.col(key), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64(key), key, "label").limit(rows)

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            begin = 0
            for texts in chunks(batch["text"]):
                found, begins = text_terms(texts)
                part = batch.iloc[begin : begin + len(texts)]
                begin += len(texts)
                yield pd.DataFrame({"key": part["key"].array, "label": part["label"].array, "terms": np.split(found.astype(np.int32), begins[1:-1])})

    # At most `rows` labels, so they fit on every executor.
    joined = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
    kind = docs.schema[key].dataType.simpleString()
    sample = joined.select(F.col(key).alias("key"), "label", "text").mapInPandas(terms, "key {0}, label double, terms array<int>".format(kind))
    # The same order every time, so that reruns give the same model.
    found = sample.toArrow().combine_chunks()
    order = np.argsort(found["key"].to_numpy(), kind="stable")
    lists = found["terms"].combine_chunks()
    flat, borders = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    terms, begins = _rows(flat, borders, order) if len(order) else (flat, borders)
    return fit(terms, begins, found["label"].to_numpy()[order])


def score_texts(docs: DataFrame, model: FactorizationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1.  Null and empty texts have no terms and get
    the share of toxic texts among the labelled ones."""
    ship_package(docs.sparkSession)
    # BUCKETS * (FACTORS + 1) numbers, whatever the number of documents.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([shared.value.score(texts) for texts in chunks(batch)] or [np.empty(0)]))

    return docs.withColumn(score, scores(F.coalesce(F.col(text), F.lit(""))))
