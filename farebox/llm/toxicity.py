"""Toxicity of documents from a learned lexicon, misspellings included.

The lexicon holds words and word stems that are far more common in documents
labelled toxic. It is stored as a trie. Running a word through the trie with up
to one edit is running it through the product of the trie and the word's
Levenshtein automaton; the states of that product are built once and reused, so
most words leave it after a few letters. A hit counts less where the words around
it show that it is quoted: in quotation marks and with no other hit nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, stored, unit_random
from farebox.llm.tokens import small_slices

LABELLED_ROWS = 20_000   # labelled documents that the lexicon is learned from
LEXICON_SIZE = 2_000     # strongest terms kept
LEAST_DOCS = 5           # toxic documents that a term must occur in,
LEAST_SHARE = 0.02       # also as a share of all of them, so that copies of one document make no term
LEAST_ODDS = 3.0         # log odds, less their standard error, from which a word counts as toxic
STEM_LETTERS = (4, 6)
END = "$"
FUZZY_LETTERS = 5        # shorter words must match exactly
FUZZY_SHARE = 0.6        # weight of a misspelt term
QUOTED_SHARE = 0.25      # weight of a quoted term
CONTEXT = 8              # words on each side that tell quotation from abuse
NO_HIT = -3.0            # log odds of a document without a hit
THRESHOLD = 0.3

WORDS = re.compile(r"[^\W_]+")
QUOTED = re.compile(r"\"[^\"\n]{1,300}\"|“[^”\n]{1,300}”|«[^»\n]{1,300}»|„[^“”\n]{1,300}[“”]")


@dataclass(frozen=True)
class Term:
    """An entry of the lexicon; a stem matches every word that begins with it."""

    text: str
    weight: float
    stem: bool = False


@dataclass(frozen=True)
class Lexicon:
    """Terms, and ordinary words that look like a misspelt term but are none."""

    terms: list[Term]
    ordinary: frozenset[str] = frozenset()


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The terms that tell toxic documents apart. ``labelled`` has ``text`` and ``toxic``.

    Counts documents, not occurrences, for each word (marked by ``END``) and each stem.
    """
    labelled = labelled.dropDuplicates(["text"])
    classes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = classes.get(1, 0), classes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon([])
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.substring(w, 1, n))
             for n in STEM_LETTERS]
    whole = F.transform(F.filter("words", lambda w: F.length(w) > 2), lambda w: F.concat(w, F.lit(END)))
    keys = labelled.select("toxic", words.alias("words")).select(
        "toxic", F.explode(F.array_distinct(F.concat(whole, *stems))).alias("key"))
    counts = stored(keys.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")), "toxicity")
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = (
        counts.withColumn("odds", odds - doubt)
        .where((F.col("toxic") >= max(LEAST_DOCS, LEAST_SHARE * n_toxic)) & (F.col("odds") >= LEAST_ODDS))
        .orderBy(F.desc("toxic"), "key").limit(LEXICON_SIZE * 3).collect())
    terms = _choose_terms({r["key"]: (r["toxic"], min(r["odds"], 8.0)) for r in found})
    return Lexicon(terms, _ordinary_words(counts.where(F.col("key").endswith(END) & (F.col("clean") > F.col("toxic"))), terms))


def _ordinary_words(words: DataFrame, terms: list[Term]) -> frozenset[str]:
    """Words of clean documents that lie within one edit of a term."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(Lexicon(terms))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for k in batch.column("key").to_pylist() if automaton.weight(w := k[:-1])], pa.string())], ["word"])

    return frozenset(r["word"] for r in words.select("key").mapInArrow(match, "word string").collect())


def _choose_terms(found: dict[str, tuple[int, float]]) -> list[Term]:
    """Keeps a stem only where no single word accounts for it.

    The words of a stem stay beside it, since only whole words are matched when misspelt. They take no other term's place.
    """
    words = {k[:-1]: v for k, v in found.items() if k.endswith(END)}
    terms: list[Term] = []
    for key, (n, odds) in sorted(found.items(), key=lambda x: (len(x[0]), x[0])):
        if key.endswith(END) or any(t.stem and key.startswith(t.text) for t in terms):
            continue
        if all(m < 0.8 * n for w, (m, _) in words.items() if w.startswith(key)):
            terms.append(Term(key, odds, stem=True))
    covered = tuple(t.text for t in terms)
    terms += [Term(w, odds) for w, (_, odds) in words.items() if not w.startswith(covered or ("\n",))]
    terms = sorted(terms, key=lambda t: (-t.weight, t.text))[:LEXICON_SIZE]
    kept = tuple(t.text for t in terms if t.stem)
    return terms + [Term(w, odds) for w, (_, odds) in words.items() if w.startswith(kept or ("\n",))]


class Automaton:
    """The product of a lexicon trie and Levenshtein automata of distance one, built as words need it."""

    def __init__(self, lexicon: Lexicon):
        self.ordinary = lexicon.ordinary
        self.children: list[dict[str, int]] = [{}]
        self.word: list[Term | None] = [None]
        self.stem: list[Term | None] = [None]  # a stem can be a word too
        for term in lexicon.terms:
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.word.append(None)
                    self.stem.append(None)
                node = self.children[node][letter]
            (self.stem if term.stem else self.word)[node] = term
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state(frozenset([(0, 0)]))

    def _state(self, places: frozenset) -> int:
        if places not in self.states:
            self.states[places] = len(self.sets)
            self.sets.append(places)
            self.moves.append({})
        return self.states[places]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if self.stem[node] and not edits:
                after.add((node, 0))  # the rest of the word is an ending
            below = self.children[node]
            if letter in below:
                after.add((below[letter], edits))
            if not edits:
                after.add((node, 1))
                for child in below.values():
                    after.add((child, 1))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1))
        self.moves[state][letter] = new = self._state(frozenset(after)) if after else -1
        return new

    def weight(self, word: str) -> float:
        """The weight of the best term within one edit of ``word``; 0 if there is none."""
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter) or self._move(state, letter)
            if state < 0:
                return 0.0
        best = 0.0
        for node, edits in self.sets[state]:
            ends = [(self.word[node], edits)]
            if not edits:
                ends += [(self.stem[node], 0)] + [(self.word[c], 1) for c in self.children[node].values()]
            for term, n in ends:
                if term and (not n or word not in self.ordinary and len(term.text) >= FUZZY_LETTERS):
                    best = max(best, term.weight * (FUZZY_SHARE if n else 1.0))
        return best


def document_odds(text: str, weights: dict[str, float]) -> tuple[float, int]:
    """The summed weight of the hits in ``text``, quoted ones reduced, and their number."""
    quotes = [m.span() for m in QUOTED.finditer(text)]
    hits = [(i, weights[w], any(a < m.start() < b for a, b in quotes))
            for i, m in enumerate(WORDS.finditer(text)) if (w := m[0].lower()) in weights]
    total = 0.0
    for k, (place, weight, quoted) in enumerate(hits):
        near = [hits[j][0] for j in (k - 1, k + 1) if 0 <= j < len(hits) and not hits[j][2]]
        alone = all(abs(place - other) > CONTEXT for other in near)
        total += weight * (QUOTED_SHARE if quoted and alone else 1.0)
    return total, len(hits)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_hits`` for every row of ``docs``.

    A null or empty text has no hit and gets the lowest score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(lexicon)
        for batch in small_slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            pieces = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " "), " ")
            coded = pieces.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            weights = {w: x for w in words if (x := automaton.weight(w))}
            hit = np.fromiter((w in weights for w in words), bool, len(words))[coded.indices.to_numpy()]
            upto = np.append(0, np.cumsum(hit))
            bounds = upto[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
            odds, hits = np.full(len(texts), NO_HIT), np.zeros(len(texts), np.int64)
            for i in np.flatnonzero(np.diff(bounds)):
                total, hits[i] = document_odds(texts[int(i)].as_py(), weights)
                odds[i] += total
            scores = 1 / (1 + np.exp(-np.minimum(odds, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(hits)],
                                             ["doc_id", "score", "n_hits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, n_hits long")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """About ``rows`` labelled documents with ``text`` and ``toxic``, chosen by a hash of the id."""
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(unit_random("of") <= share)
    # At most a few hundred kilobytes, whatever the size of the corpus.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("text", "toxic")


def fold(n: int) -> Column:
    """The fold of a document in ``n``-fold splits: the CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def learned_lexicon(spark: SparkSession, docs: DataFrame, base: str) -> Lexicon:
    """The lexicon learned from the labels in ``base``, leaving out the held-out quarter."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(fold(4) != 2)
    return learn_lexicon(labelled_sample(docs, labels))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, with a flag on those whose labels were not learned from."""
    docs = documents(spark, base)
    scores = score_toxicity(docs, learned_lexicon(spark, docs, base))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_hits")
