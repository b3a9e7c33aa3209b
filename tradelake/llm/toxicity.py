"""Toxicity classifier trained by weak supervision.

Many weak voters look at every text: lists of abusive words, patterns around
them, and words that stand out in a few labelled texts, which cover languages and
slang the lists don't know. A generative model of the votes
estimates how often each voter is right, how far voters repeat each other, and
from that the probability that a text is toxic. A linear classifier over the
texts' words then learns these probabilities.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored, whole_text

# Terms of abuse by kind, in English, German, French and Spanish. Each list is one voter.
LEXICONS = {
    "stupidity": "stupid idiot idiots moron morons imbecile dimwit halfwit idiotisch dummkopf débile idiota estúpido estúpida",
    "ridicule": "clown clowns buffoon laughingstock witzfigur bouffon payaso",
    "failure": "loser losers failure versager looser perdedor fracasado",
    "worth": "worthless useless wertlos nutzlos inútil",
    "contempt": "pathetic contemptible erbärmlich jämmerlich pathétique patético patética",
    "disgust": "disgusting repulsive revolting widerlich ekelhaft dégoûtant asqueroso asquerosa",
    "refuse": "trash garbage müll abfall ordure basura",
    "vermin": "scum vermin filth abschaum ungeziefer racaille escoria",
    "profanity": "asshole bastard bitch bullshit fuck fucking shit arschloch scheiße merde salope connard mierda cabrón puta",
    "threat": "kill murder umbringen tuer matar",
}
# Patterns over the lower-cased text; {term} stands for any word of the lists above.
PATTERNS = {
    "addressed": r"\b(?:you|du|tu|you are|you're|such an?|this|these|that|those)\s+(?:\w+\s+)?(?:{term})\b",
    "repeated": r"\b(?:{term})\b[\s\S]*\b(?:{term})\b",
}
AMBIGUOUS = {"threat"}  # these words need another voter beside them
LEARNED = [f"learned {i}" for i in range(4)]
VOTERS = [*LEXICONS, *PATTERNS, *LEARNED]


def words_of(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters."""
    return F.split(F.lower(text), r"[^\p{L}]+")


def distinct_words(text: Column) -> Column:
    """Each word of a text once."""
    return F.array_distinct(words_of(text))


def _listed() -> set[str]:
    return {t for ts in LEXICONS.values() for t in ts.split()}


def learned_words(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Words that stand in toxic texts far more often than chance allows, and listed ones that don't.

    ``labelled`` has ``_words`` and a 0/1 ``_label``. A word counts once for each
    word that follows it, so copies of one text add nothing. What is kept would
    not be expected once among all words if labels were random, and over nine
    tenths of the texts that hold it are toxic. A word of the lists that clean
    texts hold more often than toxic ones is refuted.
    """
    follows = F.transform("_words", lambda w, i: F.struct(w.alias("word"), F.get("_words", i + 1).alias("next")))
    seen = labelled.select("_label", F.inline(follows)).distinct().where("word <> ''")
    counts = seen.groupBy("word").agg(F.sum("_label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    texts = labelled.select("_label", F.explode(F.array_distinct("_words")).alias("word"))
    precision = texts.groupBy("word").agg((F.sum("_label") / (F.count(F.lit(1)) + 0.5)).alias("precision"))
    counts = stored(counts.join(precision, "word"), "word-counts")
    total = counts.agg(F.sum("toxic"), F.sum("all"), F.count(F.lit(1))).first()
    if not total[0] or total[0] == total[1]:
        return [], []
    base, rate = F.lit(total[0] / total[1]), F.col("toxic") / F.col("all")
    clean = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    surprise = F.col("all") * (F.when(rate > 0, rate * F.log(rate / base)).otherwise(0.0) + clean)
    marked = counts.where((F.col("precision") > 0.9) & (rate > base) & (surprise > math.log(total[2]) + 3)).orderBy(F.desc("toxic"), "word")
    refuted = counts.where(F.col("word").isin(sorted(_listed())) & (F.col("precision") < 0.4))
    return [r["word"] for r in marked.collect()], [r["word"] for r in refuted.collect()]  # as few as the bounded sample has


def votes(word_list: Column, text: Column, learned: list[str], refuted: list[str]) -> tuple[Column, Column]:
    """What the voters look for in ``word_list``, to be kept as ``_found``, and a bit for each voter that finds something."""
    terms = {v: t.split() for v, t in LEXICONS.items()}
    found_in = {v: set(ts) - set(refuted) for v, ts in terms.items()}
    found_in |= {v: set(learned[i :: len(LEARNED)]) for i, v in enumerate(LEARNED)}
    found = F.array_intersect(word_list, F.array(*map(F.lit, sorted(set().union(*found_in.values())))))
    strong = "|".join(t for v, ts in terms.items() if v not in AMBIGUOUS for t in ts if t not in refuted)
    bits = F.lit(0)
    for i, name in enumerate(VOTERS):
        if name in PATTERNS:
            fires = F.lower(text).rlike(PATTERNS[name].replace("{term}", strong))
        elif found_in[name]:
            fires = F.arrays_overlap("_found", F.array(*map(F.lit, sorted(found_in[name]))))
        else:
            continue
        bits = bits + F.when(fires, 1 << i).otherwise(0)
    return found, F.when(F.size("_found") > 0, bits).otherwise(0)


class LabelModel:
    """Posterior of a two-class model of voters' bits, fitted by expectation maximisation.

    ``patterns`` counts the texts for each combination of bits. A voter either
    speaks for toxicity or abstains; its evidence is how much more often it
    speaks up in toxic texts. Where voters speak together that repeat each other
    within toxic texts, each one's evidence is divided by their correlations.
    """

    def __init__(self, patterns: dict[int, int], voters: list[str] = VOTERS, rounds: int = 50) -> None:
        masks = np.array(sorted(patterns), dtype=np.int64)
        count = np.array([patterns[m] for m in masks.tolist()], dtype=np.float64)
        fired = ((masks[:, None] >> np.arange(len(voters))) & 1).astype(np.float64)
        sure = np.array([v not in AMBIGUOUS for v in voters], dtype=np.float64)
        share = np.where(fired @ sure > 0, 0.9, 0.01)
        for _ in range(rounds):
            toxic, clean = count * share, count * (1 - share)
            # Pseudo-observations keep rates off 0: a voter speaks in a tenth of toxic, a thousandth of clean texts.
            in_toxic = (toxic @ fired + 0.1) / (toxic.sum() + 1)
            in_clean = (clean @ fired + 0.001) / (clean.sum() + 1)
            prior = np.clip(toxic.sum() / count.sum(), 1e-4, 0.5)
            apart = fired - in_toxic
            shared = (apart * toxic[:, None]).T @ apart / (toxic.sum() + 1)
            scale = np.sqrt(in_toxic * (1 - in_toxic))
            self.correlations = np.clip(shared / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(self.correlations, 0)
            evidence = fired * np.log(in_toxic / in_clean) / (1 + fired @ self.correlations)
            silence = np.where(fired.any(axis=1), 0, np.log((1 - in_toxic) / (1 - in_clean)).sum())
            odds = np.log(prior / (1 - prior)) + evidence.sum(axis=1) + silence
            share = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        self.accuracies = dict(zip(voters, (prior * in_toxic / (prior * in_toxic + (1 - prior) * in_clean)).tolist()))
        self.posterior = dict(zip(masks.tolist(), share.tolist()))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    threshold: float = 0.5, max_training_rows: int = 10_000, word_slots: int = 1 << 18, penalty: float = 1e-4,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted``, 1 from ``threshold`` on.

    At most ``max_training_rows`` rows of ``labels`` (``doc_id`` and a 0/1
    ``label``) suggest words to the voters; there may be none. The label model
    sees the votes on every text. The classifier learns from at most
    ``max_training_rows`` texts, chosen by a hash of their ids; all their words
    count, hashed into ``word_slots`` features. NULL texts are scored as empty
    ones. An empty table gives an empty result; columns named ``score`` and
    ``predicted`` are replaced.
    """
    texts = docs.select(F.col(doc_id).alias("_id"), whole_text(text).alias("_text"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(max_training_rows)
    learned, refuted = learned_words(texts.join(F.broadcast(known), "_id").select("_label", words_of(F.col("_text")).alias("_words")))

    found, bits = votes(F.col("_words"), F.col("_text"), learned, refuted)
    voted = texts.withColumn("_words", distinct_words(F.col("_text"))).withColumn("_found", found)
    voted = stored(voted.select("_id", bits.alias("_votes")), "votes")
    patterns = {r["_votes"]: r["count"] for r in voted.groupBy("_votes").count().collect()}  # at most 2 ** len(VOTERS)
    result = docs.drop("score", "predicted")
    if not patterns:
        return result.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    model = LabelModel(patterns)
    posterior = voted.sparkSession.createDataFrame(list(model.posterior.items()), "_votes int, _toxic double")
    chosen = voted.distinct().orderBy(F.xxhash64("_id"), "_id", "_votes").limit(max_training_rows).join(F.broadcast(posterior), "_votes")
    sample = stored(
        texts.join(F.broadcast(chosen), "_id").select(distinct_words(F.col("_text")).alias("_words"), "_toxic"), "toxicity-sample"
    )
    words = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=word_slots, binary=True)
    # Each text stands once for either class, weighted by its posterior.
    both = words.transform(sample).select(
        "_counts", F.inline(F.array(F.struct(F.lit(1.0).alias("_label"), F.col("_toxic").alias("_weight")),
                                    F.struct(F.lit(0.0).alias("_label"), (1 - F.col("_toxic")).alias("_weight"))))
    )
    linear = LogisticRegression(
        featuresCol="_counts", labelCol="_label", weightCol="_weight", regParam=penalty, elasticNetParam=1.0,
        standardization=False, maxIter=30, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class",
    ).fit(both)
    scored = linear.transform(words.transform(result.withColumn("_words", distinct_words(whole_text(text)))))
    return (
        scored.withColumn("score", vector_to_array("_probability")[1])
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .drop("_words", "_counts", "_probability", "_raw", "_class")
    )
