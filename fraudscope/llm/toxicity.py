"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers follow negation, reported speech and an addressed target
through a clause; their product is one table of states.  A further transducer
maps words to insults with weights learned from labelled documents, and to
threats.  A match is scored by the state of its clause, so "not an idiot" and
"he said idiot" count apart from "you idiot".  A threat is held until its clause
ends and counts if a target stands before or behind it.  A logistic model of the matched
weights, fitted on labelled documents, gives the probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fraudscope.config import run_dir
from fraudscope.sources.tables import read_table

# Function words of the grammar in English, German, French and Spanish.
NEGATIONS = "not never no nobody isn aren wasn kein keine keiner nicht nie ne pas jamais aucun nunca ningún".split()
REPORTS = "said says wrote quoted called claims sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó".split()
TARGETS = "you your yours du dich dir ihr euch tu toi ton vous votre tú te ti os usted ustedes vosotros t' t’".split()
THREATS = "kill hurt destroy murder beat töten umbringen schlagen tuer frapper matar golpear".split()
# Threats with their target in the same word.
AIMED_THREATS = "matarte mataros golpearte golpearos".split()

WORD, NEGATION, REPORT, TARGET, THREAT, AIMED_THREAT, INSULT, BREAK = range(8)
NEGATION_REACH = 3
# What each transducer does with a symbol; symbols not listed leave its state.
NEGATION_STEPS = {NEGATION: lambda s: NEGATION_REACH, BREAK: lambda s: 0, WORD: lambda s: max(0, s - 1)}
REPORT_STEPS = {REPORT: lambda s: 1, BREAK: lambda s: 0}
TARGET_STEPS = {TARGET: lambda s: 1, BREAK: lambda s: 0}
PLAIN, TARGETED, NEGATED, REPORTED, THREATENED = range(5)

# The French "t'" is a word of its own; the "t" of "won't" is what is left of a negation.
TOKEN = re.compile(r"\bt['’](?=[^\W\d_])|[^\W\d_]+|[.!?;\n]+")
STEMS = range(4, 9)
TRAINING_ROWS = 50_000
LEXICON_SIZE = 5_000
MIN_SUPPORT = 5
MIN_WEIGHT = 1.8
CACHED = 200_000


def composed() -> tuple[list[list[int]], list[int]]:
    """The product of the three transducers: next state by state and symbol, and each state's reading of a match."""
    states = list(product(range(NEGATION_REACH + 1), range(2), range(2)))
    number = {s: i for i, s in enumerate(states)}
    parts = (NEGATION_STEPS, REPORT_STEPS, TARGET_STEPS)
    table = [
        [number[tuple(p.get(symbol, lambda x: x)(x) for p, x in zip(parts, state))] for symbol in range(8)]
        for state in states
    ]
    reading = [REPORTED if r else NEGATED if n else TARGETED if t else PLAIN for n, r, t in states]
    return table, reading


class Grammar(dict):
    """Word to ``(symbol, weight)``; unseen words are looked up in the lexicon and cached up to a bound."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon
        self.table, self.reading = composed()
        fixed = ((NEGATIONS, NEGATION), (REPORTS, REPORT), (TARGETS, TARGET))
        self.fixed = {w: (symbol, 0.0) for words, symbol in fixed for w in words}
        self.threats = {w: symbol for words, symbol in ((THREATS, THREAT), (AIMED_THREATS, AIMED_THREAT)) for w in words}
        # A threat that the labels say nothing about weighs as much as the worst insult.
        self.threat_weight = max(lexicon.values(), default=1.0)

    def __missing__(self, token: str) -> tuple[int, float]:
        if not token[0].isalpha():
            return BREAK, 0.0
        found = self.fixed.get(token)
        if found is None:
            weight = max([self.lexicon.get(token, 0.0), *(self.lexicon.get(token[:n] + "*", 0.0) for n in STEMS if len(token) > n)])
            found = (self.threats.get(token, INSULT if weight else WORD), weight)
        if len(self) >= CACHED:
            self.clear()
        if len(token) <= 64:
            self[token] = found
        return found

    def matches(self, text: str) -> list[float]:
        """Summed weights by reading, then the logarithm of the number of words."""
        sums, state, words, table = [0.0] * 5, 0, 0, self.table
        held = unaimed = 0.0  # weights of the clause's threats, with and without a target
        refused = -NEGATION_REACH - 2
        for token in TOKEN.findall(text.lower()):
            symbol, weight = self[token]
            words += 1
            if symbol == INSULT:
                sums[self.reading[state]] += weight
            elif symbol in (THREAT, AIMED_THREAT):
                reading = self.reading[state]
                if reading in (NEGATED, REPORTED) or words - refused <= NEGATION_REACH + 1:
                    sums[reading if reading in (NEGATED, REPORTED) else NEGATED] += weight
                elif reading == TARGETED or symbol == AIMED_THREAT:
                    sums[THREATENED] += weight or self.threat_weight
                else:
                    held += weight or self.threat_weight
                    unaimed += weight
            elif symbol == TARGET:
                sums[THREATENED] += held
                held = unaimed = 0.0
            elif symbol == BREAK:
                sums[PLAIN] += unaimed
                held = unaimed = 0.0
            elif token == "t":
                refused = words
            state = table[state][symbol]
        sums[PLAIN] += unaimed
        return [*np.log1p(sums).tolist(), float(np.log1p(sum(sums))), float(np.log1p(words))]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, with their log odds."""
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))

    def beginnings(word: Column) -> Column:
        return F.array(word, *[F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEMS])

    # A stem counts once per document, however many of its words occur.
    terms = (
        labelled.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(words, beginnings)))).alias("term"))
        .where(F.col("term").isNotNull() & (F.length("term") <= 64))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    rate = [(F.col(c) + 0.5) / (totals[k] + 1.0) for c, k in (("bad", 1), ("good", 0))]
    weighted = terms.where(F.col("bad") >= MIN_SUPPORT).withColumn("weight", F.log(rate[0] / rate[1]))
    top = weighted.where(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "term").limit(size)
    return {r["term"]: r["weight"] for r in top.collect()}


def with_matches(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, as ``__matches``, the matched weights of each text; a null text matches nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf(ArrayType(DoubleType()))
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(shared.value)
        for texts in batches:
            yield pd.Series([grammar.matches(t) for t in texts])

    return docs.select(*[F.col(f"`{c}`") for c in keep], match(F.coalesce("text", F.lit(""))).alias("__matches"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def with_labels(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Texts of the documents in ``known``, which are few whatever the input: sent to all tasks, they leave the texts in place."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[dict[str, float], list[float]]:
    """Lexicon and logistic coefficients, intercept last, from labelled documents that are not held out.

    Training takes about ``training_rows`` of them, spread by a hash of the id;
    scoring covers all rows. Without labels of both kinds the score is the share
    of toxic labels.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = training_rows / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    folder = run_dir(spark, "toxicity-training")
    with_labels(docs, known).write.parquet(folder)
    rows = spark.read.parquet(folder)
    lexicon = learn_lexicon(rows)
    if not lexicon:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return {}, [0.0] * 7 + [float(np.log(share / (1 - share)))]
    folder = run_dir(spark, "toxicity-features")
    with_matches(rows, lexicon, ["toxic"]).write.parquet(folder)
    matched = spark.read.parquet(folder)
    features = matched.select(F.col("toxic").cast("double").alias("label"), array_to_vector("__matches").alias("features"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(features)
    weights = [*map(float, model.coefficients), float(model.intercept)]
    means = [F.avg(F.when(F.col("toxic") == 1, F.col("__matches")[i])) for i in range(6)]
    threats, *usual = matched.agg(F.count_if(F.col("__matches")[THREATENED] > 0), *means).first()
    if threats < MIN_SUPPORT:
        # Too few labelled threats to learn from: one marks a document as much as all matches of a usual toxic one.
        mark = sum(w * m for w, m in zip(weights, usual))
        weights[THREATENED] = mark / float(np.log1p(max(lexicon.values()))) - weights[5]
    return lexicon, weights


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Probability of toxicity of each document, with the columns ``keep``.

    Null and empty texts are scored as texts without a match. Repeated rows get
    equal scores; an empty table gives an empty result.
    """
    keep = keep or ["doc_id"]
    lexicon, weights = fit(docs, labels)
    margin = F.lit(weights[-1])
    for i, w in enumerate(weights[:-1]):
        margin = margin + F.col("__matches")[i] * w
    score = 1 / (1 + F.exp(-margin))
    scored = with_matches(docs, lexicon, keep)
    return scored.select(*[F.col(f"`{c}`") for c in keep], score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, marking those held out from training."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
