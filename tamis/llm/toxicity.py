"""Toxicity by a weighted finite-state grammar over the words of a clause.

Small transducers each know one thing: who is addressed, what is negated, what
is somebody else's speech. Composed, they read a clause once and weigh every
insult or threat by its surroundings, so that "he said you are no idiot" counts
for less than "you idiot".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.common import batches, documents, shingle_hashes, signed
from tamis.session import read_table, stored

#: Insults in English, French, German and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumbass fool idiot imbecile jerk loser moron
    pathetic pig scum stupid trash vermin worthless
    abruti connard crétin débile ordure pourriture raclure salaud salope
    abschaum arschloch depp dummkopf dreckskerl idioten trottel versager
    basura cabrón escoria gilipollas idiotas imbécil inútil pendejo
""".split()
#: Words that threaten harm.
THREATS = """
    kill hurt destroy murder strangle
    tuer frapper détruire égorger
    töten umbringen schlagen vernichten
    matar destruir golpear degollar
""".split()
#: Words that name the person spoken to or about.
TARGETS = "you your you're u he she they him her them tu toi vous du dich ihr sie tú ti usted ustedes vosotros".split()
#: Words that turn a statement round.
NEGATIONS = "not no never isn't aren't don't won't pas jamais ne nicht kein keine nie nunca jamás".split()
#: Verbs that introduce somebody else's words.
REPORTS = """
    said says wrote writes called quoted reported claimed
    dit disait écrit sagte schrieb nannte dijo escribió llamó
""".split()

_CLAUSE_END = re.compile(r"[.!?;\n]+")
_WORD = re.compile(r"[\w']+")
_LETTERS = re.compile(r"[^\W\d_]{3,}")
_STEM_SIZES = range(3, 9)


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer over word kinds, with a weight on each step.

    ``steps`` maps (state, kind) to (next state, kind written, weight). A kind
    without a step is copied and leads to ``other``'s state.
    """

    steps: dict
    start: object = 0

    def step(self, state: object, kind: str) -> tuple[object, str, float]:
        if (state, kind) in self.steps:
            return self.steps[state, kind]
        after = self.steps.get((state, "other"), (state,))[0]
        return after, kind, 0.0

    def then(self, second: Transducer, kinds: list[str]) -> Transducer:
        """One transducer that writes what ``second`` makes of this one's output."""
        start = (self.start, second.start)
        steps, pending = {}, [start]
        while pending:
            state = pending.pop()
            if (state, "other") in steps:
                continue
            for kind in kinds:
                first, middle, weight = self.step(state[0], kind)
                last, out, more = second.step(state[1], middle)
                steps[state, kind] = ((first, last), out, weight + more)
                pending.append((first, last))
        return Transducer(steps, start)


def _insults() -> Transducer:
    """Each insult weighs 2; a further one in the clause adds 1."""
    return Transducer({(0, "insult"): (1, "abuse", 2.0), (1, "insult"): (1, "abuse", 1.0)})


def _threats() -> Transducer:
    """A word of harm weighs little by itself; towards a named person it is a threat."""
    return Transducer({(0, "target"): (1, "target", 0.0), (0, "threat"): (2, "threat", 0.25),
                       (1, "threat"): (1, "abuse", 1.5), (2, "target"): (1, "target", 1.0)})


def _targets() -> Transducer:
    """Abuse in a clause that addresses somebody weighs 1 more."""
    return Transducer({(0, "target"): (1, "target", 0.0), (0, "abuse"): (2, "abuse", 0.0),
                       (1, "abuse"): (3, "abuse", 1.0), (2, "target"): (3, "target", 1.0)})


def _negations() -> Transducer:
    """Abuse up to three words after a negation is taken back."""
    steps = {(0, "negation"): (3, "negation", 0.0)}
    for left in (3, 2, 1):
        steps |= {(left, "abuse"): (0, "denied", -2.5), (left, "negation"): (3, "negation", 0.0),
                  (left, "other"): (left - 1, "other", 0.0), (left, "target"): (left - 1, "target", 0.0)}
    return Transducer(steps)


def _reports() -> Transducer:
    """Abuse after a verb of speech is somebody else's."""
    return Transducer({(0, "report"): (1, "report", 0.0), (1, "abuse"): (1, "quoted", -1.5)})


class Grammar:
    """The composed grammar and its lexicon.

    ``terms`` are further insults with weights of their own, 1 being that of a
    known one. A term that ends in ``*`` stands for every word that begins so.
    """

    def __init__(self, terms: dict[str, float] | None = None):
        terms = terms or {}
        self.kinds = {w: kind for kind, words in (
            ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("insult", INSULTS), ("threat", THREATS))
            for w in words}
        self.words = {t: w for t, w in terms.items() if not t.endswith("*")}
        self.stems = {t[:-1]: w for t, w in terms.items() if t.endswith("*")}
        self.sizes = sorted({len(stem) for stem in self.stems})
        kinds = ["other", "report", "negation", "target", "insult", "threat", "abuse"]
        whole = _insults()
        for more in (_threats(), _targets(), _negations(), _reports()):
            whole = whole.then(more, kinds)
        self.steps, self.start = whole.steps, whole.start
        self.finder = ahocorasick.Automaton()
        for word in [w for w, kind in self.kinds.items() if kind in ("insult", "threat")] + [*self.words, *self.stems]:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def own_weight(self, word: str) -> float:
        """The weight of a learned insult; 0 for other words."""
        if word in self.words:
            return self.words[word]
        return next((self.stems[word[:size]] for size in self.sizes if word[:size] in self.stems), 0.0)

    def clause(self, text: str) -> tuple[float, float]:
        """What known and what learned words of one lower-case clause weigh."""
        state, known, learned = self.start, 0.0, 0.0
        for word in _WORD.findall(text):
            kind, own = self.kinds.get(word, "other"), 0.0
            if kind == "other" and (own := self.own_weight(word)):
                kind = "insult"
            state, _, weight = self.steps[state, kind]
            if own:
                learned += own * weight
            else:
                known += weight
        return max(0.0, known), max(0.0, learned)

    def strength(self, text: str | None) -> tuple[float, float, float]:
        """What the whole text's clauses weigh: known words, learned words, and the latter in a hundred words.

        Known words: the worst clause, and a little for each further one. Learned
        words can be harmless now and then, so that their sum and their
        density count. A clause that is repeated counts once.
        """
        text = (text or "").lower()
        known, learned, done = [], {}, 0
        for end, _ in self.finder.iter(text):
            if end < done:
                continue
            start = max(done, *(text.rfind(mark, done, end) + 1 for mark in ".!?;\n"))
            stop = _CLAUSE_END.search(text, end)
            done = stop.start() if stop else len(text)
            clause = text[start:done]
            certain, learned[clause] = self.clause(clause)
            known.append(certain)
        known.sort(reverse=True)
        total = sum(learned.values())
        return (known[0] + 0.25 * min(4.0, sum(known[1:])) if known else 0.0, min(total, 20.0),
                min(100 * total / (len(text.split()) + 50), 20.0) if total else 0.0)


def one_of_each(labelled: DataFrame) -> DataFrame:
    """``labelled`` with one text for each group of copies, also lightly edited ones.

    Copies share the least hash of their five-word shingles, and with it their label.
    """
    def sign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            least = [signed(hashes.min()[None])[0] if len(hashes) else 0
                     for hashes in map(shingle_hashes, batch["text"].to_pylist())]
            yield batch.append_column("family", pa.array(least, pa.int64()))

    signed_texts = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(
        sign, "toxic int, text string, family bigint")
    return signed_texts.dropDuplicates(["toxic", "family"]).drop("family")


def _surprise(bad: np.ndarray, all_bad: int, good: np.ndarray, all_good: int) -> np.ndarray:
    """Twice the log-likelihood ratio of two shares against one common share."""
    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / expected), 0.0)

    share = (bad + good) / (all_bad + all_good)
    return 2 * (part(bad, all_bad * share) + part(good, all_good * share)
                + part(all_bad - bad, all_bad * (1 - share) + 1e-9) + part(all_good - good, all_good * (1 - share) + 1e-9))


def learn_terms(labelled: DataFrame, least_texts: int = 5, least_surprise: float = 30.0) -> dict[str, float]:
    """Words, and beginnings of words, that tell toxic texts from others, with their weights.

    A word must stand in ``least_texts`` toxic texts, whatever their language,
    and be so much commoner there that chance doesn't explain it, even among
    millions of candidates. The same holds for a beginning, but only texts where
    it begins two different words count, since one word may begin so by chance.
    A term's weight is the log of how much commoner it is in toxic texts, 6
    counting as much as a known insult. Of terms that begin one another only
    the most telling is kept, so a stem stands for all forms of an inflected
    insult. Texts should be different ones (see :func:`one_of_each`). With few
    labels little is learned, and nothing without toxic ones.
    """
    counts = ["good", "bad", "good_seen", "bad_seen"]

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, telling = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches(source):
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                words = set(_LETTERS.findall((text or "").lower()))
                stems = Counter(word[:size] + "*" for word in words for size in _STEM_SIZES if size <= len(word))
                seen[toxic].update([*words, *stems])
                telling[toxic].update([*words, *(stem for stem, forms in stems.items() if forms > 1)])
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string())} | {
            name: pa.array([side[t] for t in terms], pa.int64())
            for name, side in zip(counts, (*telling, *seen))})

    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    all_good, all_bad = totals.get(0, 0), totals.get(1, 0)
    found = (labelled.select("toxic", "text").mapInArrow(count, "term string, " + ", ".join(f"{c} bigint" for c in counts))
             .groupBy("term").agg(*[F.sum(c).alias(c) for c in counts])
             .where((F.col("bad") >= least_texts) & (F.col("bad") * all_good > 3 * F.col("good") * all_bad)).toPandas())
    if found.empty:
        return {}
    found["surprise"] = _surprise(found["bad"].to_numpy(float), all_bad, found["good"].to_numpy(float), all_good)
    found["weight"] = np.log((found["bad_seen"] + 0.5) / (all_bad + 1)) - np.log((found["good_seen"] + 0.5) / (all_good + 1))
    known = {*INSULTS, *THREATS, *TARGETS, *NEGATIONS, *REPORTS}
    found = found[(found["surprise"] >= least_surprise) & ~found["term"].isin(known)]
    found["size"] = -found["term"].str.len()
    kept, begun = {}, set()
    for row in found.sort_values(["surprise", "size", "term"], ascending=[False, True, True]).itertuples():
        bare = row.term.rstrip("*")
        starts = [bare[:size] for size in range(1, len(bare) + 1)]
        if bare not in begun and not any(start + "*" in kept for start in starts) and bare not in kept:
            kept[row.term] = row.weight / 6
            begun.update(starts)
    return kept


def fit_curve(strength: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slopes and intercept of the logistic curve from the strengths to probability.

    Newton's method with a weak pull towards slopes of 2, 1 and 0.5 and an
    intercept of -3, which alone decides when there are no labels.
    """
    x = np.column_stack([strength, np.ones(len(strength))])
    prior = np.array([2.0, 1.0, 0.5, -3.0])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + (w - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return np.append(np.maximum(w[:-1], 0.01), w[-1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = 10000) -> DataFrame:
    """``score`` of every whole text: how likely it is to be labelled toxic.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). At most about ``sample`` of
    its rows, picked by a hash of the text, teach the grammar new insults and
    set the curve from its weights to probabilities. Empty and missing texts get
    the score of a text without any match.
    """
    share = min(1.0, sample / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text", "toxic")
    picked = stored(one_of_each(picked), "labelled")
    terms = learn_terms(picked)
    names = ("known", "learned", "density")
    schema = ", ".join(f"{name} double" for name in names)

    def weigh(key: str):
        def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            strength = Grammar(terms).strength
            for batch in batches(source):
                weights = np.array([strength(text) for text in batch["text"].to_pylist()], float).reshape(-1, 3)
                yield pa.RecordBatch.from_pydict({key: batch[key], **dict(zip(names, weights.T))})
        return run

    rows = np.array(picked.mapInArrow(weigh("toxic"), f"toxic int, {schema}").collect(), float).reshape(-1, 4)
    *slopes, base = fit_curve(rows[:, 1:], rows[:, 0]).tolist()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh("doc_id"), f"doc_id bigint, {schema}")
    height = sum((slope * F.col(name) for slope, name in zip(slopes, names)), F.lit(base))
    return weighed.select("doc_id", (1 / (1 + F.exp(-height))).alias("score"))


def training_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a toxicity label, without the third that is held out."""
    known = labels.where("toxic is not null").select("doc_id", "toxic").where(~is_held_out())
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic")


def is_held_out() -> Column:
    """Rows that never teach the model; they show how well it does on new text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = documents(spark, folder)
    found = score_toxicity(docs, training_labels(docs, read_table(spark, folder, "labels")))
    return found.select("doc_id", is_held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))
