"""A toxicity score that doesn't depend on which group of people is named.

A sparse logistic model over word stems is fitted to labelled texts. In every
text that names a group, the name is also swapped for other groups' names, and
the fit is penalised for each change in score this makes. So a group that toxic
texts happen to mention often doesn't make neutral mentions of it look toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.text import bounded_sample

STEM = 5
"""Letters of a word that count. Inflected and compound forms share their stem."""
SAMPLE_ROWS = 4_000
"""Labelled documents per label that the classifier is built from."""
STEMS = 2_000
"""Stems that enter the fit: those whose frequency differs most between labels."""
SPARSITY = 0.002
SWAP_PENALTY = 10.0
STEPS = 400

IDENTITIES = [
    ["people", "women", "men", "muslims", "jews", "christians", "hindus", "immigrants", "refugees", "gays", "lesbians", "africans", "asians", "arabs", "latinos"],
    ["person", "woman", "man", "muslim", "jew", "christian", "hindu", "immigrant", "refugee", "gay", "lesbian", "african", "asian", "arab", "latino"],
    ["local", "female", "male", "muslim", "jewish", "christian", "hindu", "foreign", "gay", "lesbian", "trans", "disabled", "black", "white", "african", "asian", "arab"],
    ["menschen", "frauen", "männer", "muslime", "juden", "christen", "hindus", "einwanderer", "geflüchtete", "schwule", "lesben", "afrikaner", "asiaten", "araber"],
    ["mensch", "frau", "mann", "muslim", "jude", "christ", "hindu", "ausländer", "flüchtling", "schwuler", "lesbe", "afrikaner", "asiate", "araber"],
    ["einheimische", "weibliche", "männliche", "muslimische", "jüdische", "christliche", "ausländische", "lesbische", "behinderte", "schwarze", "weiße", "afrikanische", "asiatische", "arabische"],
    ["gens", "femmes", "hommes", "musulmans", "juifs", "chrétiens", "hindous", "immigrés", "réfugiés", "homosexuels", "lesbiennes", "africains", "asiatiques", "arabes"],
    ["personne", "femme", "homme", "musulman", "juif", "chrétien", "hindou", "immigré", "réfugié", "homosexuel", "lesbienne", "africain", "asiatique", "arabe"],
    ["locale", "féminine", "masculine", "musulmane", "juive", "chrétienne", "étrangère", "homosexuelle", "trans", "handicapée", "noire", "blanche", "africaine"],
    ["personas", "mujeres", "hombres", "musulmanes", "judíos", "cristianos", "hindúes", "inmigrantes", "refugiados", "homosexuales", "lesbianas", "africanos", "asiáticos", "árabes"],
    ["persona", "mujer", "hombre", "musulmán", "judío", "cristiano", "hindú", "inmigrante", "refugiado", "homosexual", "lesbiana", "africano", "asiático", "árabe"],
    ["local", "femenina", "masculina", "musulmana", "judía", "cristiana", "extranjera", "trans", "discapacitada", "negra", "blanca", "africana", "asiática"],
]
"""Words for groups of people that can stand in each other's place: plural nouns,
singular nouns and adjectives of each language, the neutral word first."""

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    """Stems of the text, and once more with ``+`` those found at least twice."""
    counts: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        counts[word[:STEM]] += n
    return set(counts) | {stem + "+" for stem, n in counts.items() if n > 1}


def swapped(text: str, identities: list[list[str]]) -> list[str]:
    """The text with the groups it names exchanged: once for every other group
    of the same list. Nothing if it names none."""
    words = set(_WORD.findall(text.lower()))
    versions = []
    for terms in identities:
        if named := [t for t in terms if t in words]:
            pattern = re.compile(r"\b(" + "|".join(map(re.escape, named)) + r")\b", re.IGNORECASE)
            versions += [pattern.sub(new, text) for new in terms if named != [new]]
    return versions


def _differing_stems(texts: list[str], labels: np.ndarray) -> list[str]:
    """The stems that tell the labels apart best, by the z-score of their shares."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else clean).update(features(text))
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()

    def z(stem: str) -> float:
        share = (toxic[stem] + clean[stem] + 1) / (n_toxic + n_clean + 2)
        return abs(toxic[stem] / n_toxic - clean[stem] / n_clean) / (share * (1 - share)) ** 0.5

    known = sorted(s for s in toxic.keys() | clean.keys() if toxic[s] + clean[s] > 2)
    return sorted(known, key=z, reverse=True)[:STEMS]


def _matrix(texts: list[str], place: dict[str, int]) -> np.ndarray:
    matrix = np.zeros((len(texts), len(place)), np.float32)
    for row, text in enumerate(texts):
        matrix[row, [place[s] for s in features(text) if s in place]] = 1
    return matrix


def _swap_costs(texts: list[str], identities: list[list[str]], place: dict[str, int]) -> np.ndarray:
    """The mean squared score change of all swaps, as a quadratic form over the
    features in ``place``.

    A swap changes only features of words for groups. So each text is cut down to
    words with such stems, equal remains are swapped once, and the size of the
    result depends on neither the number of texts nor that of swaps.
    """
    costs, swaps = np.zeros((len(place), len(place)), np.float32), 0
    remains = Counter(" ".join(sorted(w for w in _WORD.findall(text.lower()) if w[:STEM] in place)) for text in texts)
    for text, times in remains.items():
        own = features(text)
        for version in swapped(text, identities):
            new = features(version)
            at = [place[f] for f in (*(own - new), *(new - own))]
            signs = np.repeat([1, -1], [len(own - new), len(new - own)])
            costs[np.ix_(at, at)] += times * np.outer(signs, signs)
            swaps += times
    return costs / max(swaps, 1)


def _steepness(matrix: np.ndarray, weights: np.ndarray) -> float:
    """Largest eigenvalue of the weighted Gram matrix, by power iteration,
    with a margin."""
    vector = np.random.default_rng(0).random(matrix.shape[1], np.float32)
    for _ in range(30):
        vector = (weights * (matrix @ vector)) @ matrix
        size = float(np.linalg.norm(vector))
        if not size:
            return 0.0
        vector /= size
    return 1.2 * size


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    offset: float

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], identities: list[list[str]] = IDENTITIES, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
        """Minimise the log loss, balanced between labels, plus ``swap_penalty``
        times the mean squared score change of swaps, plus a term that keeps
        few stems. Accelerated proximal gradient steps."""
        y = np.array(labels, np.float32)
        if len(set(labels)) < 2:
            share = float(y.mean()) if len(y) else 0.0
            return cls({}, float(np.log((share + 0.01) / (1.01 - share))))
        named = sorted({f for terms in identities for t in terms for f in (t[:STEM], t[:STEM] + "+")})
        place = {s: i for i, s in enumerate(dict.fromkeys(named + _differing_stems(texts, y)))}
        x = _matrix(texts, place)
        costs = 2 * swap_penalty * _swap_costs(texts, identities, {s: place[s] for s in named})
        weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())).astype(np.float32)
        steepest = float(np.linalg.eigvalsh(costs)[-1]) if named else 0.0
        rate = 1 / ((_steepness(x, weight) + 1) / 4 + steepest + 1e-6)
        w = ahead = np.zeros(len(place), np.float32)
        b = ahead_b = 0.0
        for step in range(STEPS):
            error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_b, -30, 30))) - y)
            slope = error @ x
            slope[: len(named)] += costs @ ahead[: len(named)]
            moved = ahead - rate * slope
            new, new_b = np.sign(moved) * np.maximum(np.abs(moved) - rate * SPARSITY, 0), ahead_b - rate * float(error.sum())
            push = step / (step + 3)
            ahead, ahead_b = new + push * (new - w), new_b + push * (new_b - b)
            w, b = new, new_b
        offset = b + _offset_for(x @ w + b, y)
        return cls({s: float(w[i]) for s, i in place.items() if w[i]}, offset)

    def score(self, text: str) -> float:
        total = self.offset + sum(self.weights.get(f, 0.0) for f in features(text))
        return 1 / (1 + np.exp(-min(max(total, -30.0), 30.0)))


def _offset_for(scores: np.ndarray, y: np.ndarray) -> float:
    """What to add so that most labelled texts fall on their side of 0."""
    order = np.argsort(scores)
    ranked, marks = scores[order], y[order]
    wrong = np.concatenate([[0], np.cumsum(marks)]) + np.concatenate([np.cumsum((1 - marks)[::-1])[::-1], [0]])
    edges = np.concatenate([[ranked[0] - 1], (ranked[1:] + ranked[:-1]) / 2, [ranked[-1] + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    return -float(edges[best[len(best) // 2]])


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``labelled`` rows (doc_id, text, label 0 or 1), about
    ``sample_rows`` of each label. Without both labels, all texts score alike."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1)).select("doc_id", "text", "label")
    sample = sorted((r.text, r.label) for r in bounded_sample(rows, sample_rows, "label").collect())
    return ToxicityModel.fit([t for t, _ in sample], [k for _, k in sample])


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability-like score, 0 to 1, that the whole text is toxic; 0.5 parts
    the labels best. Null counts as empty."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((float(model.score(t.as_py() or "")) for t in texts), pa.float64())

    return run(text)
