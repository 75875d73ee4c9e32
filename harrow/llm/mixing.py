"""Mixing a corpus to target weights by soft membership.

A document rarely carries a domain label. A classifier, fitted on a table of labelled
documents, gives each document its probable share in every domain. Then every document
gets a rate: how often it should be read in training. Where a document comes from is known,
so each domain is further divided by source, and every source has a target of its own. The
rates are the nonnegative least squares fit by which the expected tokens of each domain and
source come to their target, found by projected gradient steps: each step sums the tokens
over all documents, and all that leaves the executors is one number per domain and source.

Everything runs in Spark expressions. The classifier is naive Bayes over the words present
in a document. It keeps only words that are much more or less frequent in some domain than
elsewhere, and of those the most telling one in each of 32,768 hash classes, so the table of
weights has the same size for any corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.common import let, passing, stored
from harrow.sources.files import read_table

SLOTS = 1 << 15
#: A word says something about a domain if it is this many times as frequent (or as rare) there
#: as in all labelled documents, and this many standard errors off what chance would give.
CHANGE, MARGIN = 3.0, 5.0
#: Most gradient steps, and the change of the domains' tokens, as a share of all, at which they end.
STEPS, ENOUGH = 40, 1e-3

#: The mix of a training corpus: no tokens from junk or toxic text.
TRAINING_MIX = {"good": 1.0, "junk": 0.0, "toxic": 0.0}


def constant(values: list, kind: str) -> Column:
    """A constant array of numbers, folded once when the query is planned."""
    return (F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()).cast(f"array<{kind}>")


def present(text: Column) -> Column:
    """The distinct words of a text, without case and punctuation marks, as hashes."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[\s.,;:]+"), lambda w: F.xxhash64(w)))


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[Column, Column]:
    """What scores a row with the word hashes ``seen``: its ``telling`` ones, and from them the probability of each domain.

    Fitted on all of ``docs`` (key, text) that ``labelled`` (key, domain) names.
    """
    # Labels grow with the corpus, so no task holds them all.
    known = docs.join(labelled.where(F.col("domain").isin(domains)).hint("merge"), "key").select("domain", present(F.col("text")).alias("seen"))
    # A text that occurs thousands of times says no more than once.
    known = stored(known.dropDuplicates(), "labelled-words")
    sizes = {r["domain"]: r["n"] for r in known.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    size = [sizes.get(d, 0) for d in domains]
    total = sum(size) or 1
    counts = known.select("domain", F.explode("seen").alias("h")).groupBy("h").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(F.col("domain") == d) for d in domains)).alias("got")
    )

    def weight(i: int) -> Column:
        got, expected = F.col("got")[i], F.col("n") * (size[i] / total)
        change = F.log((got + 1) / (expected + 1))
        telling = (F.abs(got - expected) > MARGIN * F.sqrt(expected + 1)) & (F.abs(change) > math.log(CHANGE))
        return F.when(telling, F.round(change, 3)).otherwise(0.0)

    weighed = counts.select("h", "n", F.array(*map(weight, range(len(domains)))).alias("w"))
    gain = F.struct(F.array_max(F.transform("w", F.abs)) * F.sqrt("n"), "h", "w")
    slot = lambda h: F.pmod(h, F.lit(SLOTS)).cast("int")
    best = weighed.where(F.exists("w", lambda x: x != 0)).groupBy(slot(F.col("h")).alias("slot")).agg(F.max(gain).alias("g"))
    table = {r["slot"]: (r["h"], r["w"]) for r in best.select("slot", "g.h", "g.w").collect()}
    own = constant([table[s][0] if s in table else 0 for s in range(SLOTS)], "bigint")
    telling = F.filter("seen", lambda h: F.get(own, slot(h)) == h)

    def score(i: int) -> Column:
        w = constant([table[s][1][i] if s in table else 0 for s in range(SLOTS)], "double")
        return F.aggregate("telling", F.lit(math.log((size[i] + 1) / (total + len(domains)))), lambda a, h: a + F.get(w, slot(h)))

    # Shares are the scores' exponentials, taken from the largest score to stay in range.
    scores = F.array(*map(score, range(len(domains))))
    exps = lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s)))
    shares = lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, y: a + y))
    return telling, let(let(scores, exps), shares)


def rates(found: DataFrame, weights: Mapping[str, float], sources: list[float], tokens: float | None = None) -> Column:
    """The rate of each row of ``found`` (n_tokens, shares, home).

    ``shares`` are in the order of ``weights``; ``home`` is the place of the row's source in ``sources``, their weights.
    """
    k = len(weights)

    def sums(rate: Column) -> list[float]:
        rated = found.select("home", "n_tokens", "shares", rate.alias("r"))
        got = rated.groupBy("home").agg(*(F.sum(F.col("n_tokens") * F.col("shares")[i] * F.col("r")) for i in range(k))).collect()
        by_home = {row[0]: row[1:] for row in got}
        return [x or 0.0 for j in range(len(sources)) for x in by_home.get(j, [0.0] * k)]

    held = sums(F.lit(1.0))
    parts = [v * w for v in sources for w in weights.values()]
    whole = sum(parts) or 1.0
    wanted = list(weights.values()) * len(sources)
    budget = sum(h for h, w in zip(held, wanted) if w > 0) if tokens is None else tokens
    aims = [budget * p / whole for p in parts]
    steps: list[list[float]] = []

    def rate() -> Column:
        if not steps:
            return F.lit(1.0)
        moves = F.array(*(constant(s, "double") for s in steps))
        change = lambda s: sum((F.get(s, F.col("home") * k + i) * F.col("shares")[i] for i in range(1, k)), F.get(s, F.col("home") * k) * F.col("shares")[0])
        return F.aggregate(moves, F.lit(1.0), lambda r, s: F.greatest(F.lit(0.0), r - change(s)))

    now, moved = held, math.inf
    while len(steps) < STEPS and moved > ENOUGH * max(sum(held), 1.0):
        # Measured against what is there, a step takes a domain whose documents belong to it alone right to its target.
        steps.append([(n - a) / max(h, 1.0) for n, a, h in zip(now, aims, held)])
        before, now = now, sums(rate())
        moved = sum(abs(n - b) for n, b in zip(now, before))
    # A good document has some small share in unwanted domains too, which the fit pays for with
    # wanted tokens; each source gets those back.
    total = lambda values, j: sum(values[j * k + i] for i, w in enumerate(weights.values()) if w > 0)
    scale = [total(aims, j) / n if (n := total(now, j)) > 0 else 0.0 for j in range(len(sources))]
    return rate() * F.get(constant(scale, "double"), F.col("home"))


def mix(
    docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], key: str = "doc_id", text: str = "text", tokens: float | None = None,
    source: str | None = None, sources: Mapping[str | None, float] | None = None, whole: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: the key, the source if one is named, ``n_tokens``, ``shares`` (domain to probability), ``rate`` and ``copies``.

    ``labelled`` has (key, domain); ``weights`` gives each domain's part of the mix, and
    ``tokens`` the size of the mix (by default, as many as the corpus holds in domains with a
    weight). ``source`` is the column that says where a document comes from, and ``sources``
    gives each source's part of every domain: by default all the same, and none for a source
    it leaves out. Documents without a source are a source of their own, None. ``copies``
    rounds the rate up or down by a hash of the key and text, so that the expected tokens stay
    the same. With ``whole``, each row also has ``row``, a struct of all columns of ``docs``.

    A NULL or blank text has no tokens, and the shares of the labelled documents as a whole.
    Without labelled documents all domains are equally likely. Labels of unknown documents or
    domains count for nothing; rows with the same or a NULL key are judged one by one.
    """
    domains = list(weights)
    origin = F.col(source).cast("string") if source else F.lit(None).cast("string")
    carried, rest = ([F.struct(*docs.columns).alias("row")], ["row"]) if whole else ([], [])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), origin.alias("source"), *carried)
    names = sorted((r[0] for r in texts.select("source").distinct().collect()), key=lambda n: (n is not None, n)) if source else [None]
    parts = [1.0 if sources is None else sources.get(n, 0.0) for n in names]
    numbers = [F.when(F.col("source").eqNullSafe(F.lit(n)), j) for j, n in enumerate(names)]
    home = F.coalesce(*numbers, F.lit(0)).alias("home")

    with passing():
        telling, shares = posteriors(texts.select("key", "text"), labelled.toDF("key", "domain"), domains)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "key", "text"), F.lit(1 << 20)) / float(1 << 20)
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    counted = texts.select("key", "source", home, chance.alias("chance"), n_tokens.alias("n_tokens"), present(F.col("text")).alias("seen"), *rest)
    kept = ["key", "source", "home", "chance", "n_tokens", *rest]
    found = stored(counted.select(*kept, telling.alias("telling")).select(*kept, shares.alias("shares")), "shares")
    rated = found.withColumn("rate", rates(found, weights, parts, tokens))
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    keys = [F.col("key").alias(key), *([F.col("source").alias(source)] if source else [])]
    return rated.select(*keys, "n_tokens", named.alias("shares"), "rate", F.floor(F.col("rate") + F.col("chance")).cast("int").alias("copies"), *rest)


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from (doc_id, quality, toxic): toxic, else junk where quality is 0, else good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's share in good, junk and toxic text, and how often it is read in a mix of as much good text from every source."""
    labels = label_domains(read_table(spark, tables_dir, "labels"))
    return mix(read_table(spark, tables_dir, "documents"), labels, TRAINING_MIX, source="source")
