"""Secrets in texts: passwords and keys that are given away by their form or by looking random.

Assigned values, access keys and hexadecimal strings are found by patterns. Any other long
run of letters and digits may be a key too, or a name, a path or a title. A key is drawn at
random from the alphabet of its encoding. So each run is put to tests of randomness in the
narrowest encoding that has all its characters: whether capitals, small letters and digits
are as frequent as they should be, and the symbols of each kind equally so (chi-squared);
whether these kinds alternate as often as by chance (runs); and whether a symbol says
something about the next (serial correlation).

A run is dismissed where the tests speak against chance. With many runs some true keys
would fail as well. The level of the tests is therefore set for each class of lengths by
the Benjamini-Hochberg rule over the whole corpus: of the runs dismissed, at most
``KEYS_LOST`` are expected to be keys.
"""

from __future__ import annotations

import math
import re
import string
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.common import spare
from harrow.llm.privacy import blanked
from harrow.sources.files import read_table


class Form(NamedTuple):
    """Secrets of one form: lower-case text of which a text with one has some, the pattern, the group that counts and its least length."""

    name: str
    hints: tuple[str, ...]
    pattern: re.Pattern
    group: int
    least: int


#: In the order in which spans with the same start are listed.
FORMS = (
    Form("assign", ("passw", "secret", "token", "api"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    Form("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), 0, 18),
    Form("hex", ("",), re.compile("[0-9a-f]{16,}"), 0, 16),
)
#: Shorter runs are too short for the tests to tell a key from a word.
RUN = re.compile("[A-Za-z0-9+/_-]{20,}")

UPPER, LOWER, DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
#: The kinds of symbols of each encoding, in the order of their values; the narrowest encoding comes first.
ENCODINGS = (
    (DIGITS, "ABCDEF"), (UPPER, "234567"), (DIGITS, LOWER), (DIGITS, UPPER),
    (UPPER, LOWER, DIGITS), (UPPER, LOWER, DIGITS, "+/"), (UPPER, LOWER, DIGITS, "-_"),
)
VALUES = [{c: i for i, c in enumerate("".join(kinds))} for kinds in ENCODINGS]

#: Expected share of keys among the runs that are dismissed, at most.
KEYS_LOST = 0.05
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
STEPS_PER_TEN, STEPS = 10, 300

SPAN = "struct<kind:string,start:int,end:int,value:string,step:int>"


def tail(z: float) -> float:
    """Probability that a standard normal variable exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def excess(statistic: float, mean: float, variance: float) -> float:
    """p-value of a chi-squared statistic with this mean and variance.

    With fewer symbols than values it is no true chi-squared variable. It is compared with a
    gamma variable of the same moments, by way of its cube root, which is close to normal.
    """
    if mean <= 0 or variance <= 0:
        return 1.0
    ninth = variance / mean**2 / 9
    return tail(((max(statistic, 0.0) / mean) ** (1 / 3) - 1 + ninth) / math.sqrt(ninth))


def uniformity(counts: np.ndarray, kinds: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """p-values of how often each kind of symbol occurs, and of how evenly the symbols of the same kind do.

    ``counts`` is per symbol, ``kinds`` the total of each kind and ``sizes`` its number of symbols.
    """
    n, share = kinds.sum(), sizes / sizes.sum()
    between = (kinds**2 / share).sum() / n - n
    first = excess(between, sizes.size - 1, 2 * (sizes.size - 1) + ((1 / share).sum() - sizes.size**2 - 2 * sizes.size + 2) / n)
    squares = np.add.reduceat(counts**2, np.cumsum(sizes) - sizes)
    held = kinds > 0
    within = (squares[held] * sizes[held] / kinds[held] - kinds[held]).sum()
    return first, excess(within, (sizes[held] - 1).sum(), (2 * (sizes[held] - 1) * (kinds[held] - 1) / kinds[held]).sum())


def alternation(kind: np.ndarray, kinds: np.ndarray) -> float:
    """p-value of the number of runs of symbols of the same kind, given how many there are of each."""
    n, two, three = kind.size, (kinds**2).sum(), (kinds**3).sum()
    variance = (two * (two + n * (n + 1)) - 2 * n * three - n**3) / (n**2 * (n - 1))
    runs = 1 + int((kind[1:] != kind[:-1]).sum())
    return 2 * tail(abs(runs - (n * (n + 1) - two) / n) / math.sqrt(variance)) if variance > 0 else 1.0


def correlation(x: np.ndarray) -> float:
    """p-value of the correlation between neighbouring values."""
    d = x - x.mean()
    total = d @ d
    return 2 * tail(abs(d[1:] @ d[:-1] / total + 1 / x.size) * math.sqrt(x.size)) if total else 0.0


def together(ps: tuple[float, ...]) -> float:
    """The p-value of several independent tests at once (Fisher's method)."""
    if min(ps) <= 0:
        return 0.0
    half = -sum(map(math.log, ps))
    return min(1.0, math.exp(-half) * sum(half**i / math.factorial(i) for i in range(len(ps))))


def randomness(run: str) -> float | None:
    """How well ``run`` goes with random symbols of its encoding (a p-value); None if no encoding has all its characters.

    Runs with letters of one case only or with digits only are words or numbers: None, too.
    """
    if sum(any(map(run.__contains__, kind)) for kind in (UPPER, LOWER, DIGITS)) < 2:
        return None
    used = set(run)
    for encoding, values in zip(ENCODINGS, VALUES):
        if used <= values.keys():
            x = np.fromiter(map(values.__getitem__, run), np.int64, len(run))
            sizes = np.array([len(kind) for kind in encoding])
            kind = np.searchsorted(np.cumsum(sizes), x, "right")
            counts, kinds = np.bincount(x, minlength=len(values)).astype(float), np.bincount(kind, minlength=sizes.size).astype(float)
            return together((*uniformity(counts, kinds, sizes), alternation(kind, kinds), correlation(x)))
    return None


def spans(text: str | None) -> list[dict]:
    """The secrets of a known form in a text, and the runs that may be others with the ``step`` of their p-value."""
    text = text or ""
    lower, found = text.lower(), []
    for order, form in enumerate(FORMS):
        if any(hint in lower for hint in form.hints):
            found += [(m.start(), order, m.end(), form.name, None) for m in form.pattern.finditer(text) if len(m[form.group]) >= form.least]
    covered = sorted((start, end) for start, _, end, _, _ in found)
    for m in RUN.finditer(text):
        if any(start < m.end() and m.start() < end for start, end in covered):
            continue
        p = randomness(m[0])
        if p is not None:
            step = STEPS if p <= 0 else min(int(-math.log10(p) * STEPS_PER_TEN), STEPS)
            found.append((m.start(), len(FORMS), m.end(), "random", step))
    return [{"kind": kind, "start": start, "end": end, "value": text[start:end], "step": step} for start, _, end, kind, step in sorted(found, key=lambda s: s[:3])]


def found_spans(text: str) -> Column:
    """``spans`` of a text column."""
    return F.pandas_udf(lambda texts: pd.Series([spans(t) for t in texts], dtype=object), f"array<{SPAN}>")(text)


def length_class(span: Column) -> Column:
    """Runs of similar length, whose tests have a similar power: two classes to each doubling."""
    return F.floor(2 * F.log2(span["end"] - span["start"])).cast("int")


def dismissal_steps(found: DataFrame) -> dict[int, int]:
    """Per class of lengths, the step of the p-value from which on runs are dismissed; ``found`` has all (spans).

    The largest p-value p is taken for which p times the number of runs is at most
    ``KEYS_LOST`` times the number of runs at or below p.
    """
    run = found.select(F.explode("spans").alias("s")).where("s.step IS NOT NULL")
    counts: dict[int, np.ndarray] = {}
    for length, step, n in run.groupBy(length_class(F.col("s")).alias("length"), "s.step").count().collect():
        counts.setdefault(length, np.zeros(STEPS + 1, np.int64))[step] = n
    levels = 10.0 ** (-np.arange(STEPS + 1) / STEPS_PER_TEN)
    result = {}
    for length, steps in counts.items():
        below = steps[::-1].cumsum()[::-1]
        holds = np.flatnonzero((below > 0) & (levels * steps.sum() <= KEYS_LOST * below))
        result[length] = int(holds[0]) if holds.size else STEPS + 1
    return result


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``secrets`` (underscores go before the name if it is taken).

    Its fields are ``spans`` (kind, start, end in code points, value) by start, and ``text``,
    where the kind in brackets stands for every span. Kinds are ``assign``, ``access``, ``hex``,
    which may overlap, and ``random`` for runs that look drawn at random and touch none of
    these. A NULL text counts as empty. Repeated rows are judged alike, and an empty table
    stays empty. Texts are read twice instead of being stored with what was found in them.
    """
    out, body = spare(docs, "secrets"), F.coalesce(F.col(text), F.lit(""))
    steps = dismissal_steps(docs.select(found_spans(text).alias("spans")))
    limits = F.create_map(*(F.lit(x) for pair in steps.items() for x in pair)) if steps else F.create_map().cast("map<int,int>")
    listed = spare(docs, "_spans")
    kept = F.filter(found_spans(text), lambda s: s["step"].isNull() | (s["step"] < F.coalesce(F.try_element_at(limits, length_class(s)), F.lit(STEPS + 1))))
    shown = F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return docs.withColumn(listed, shown).withColumn(out, F.struct(F.col(listed).alias("spans"), blanked(body, F.col(listed)).alias("text"))).drop(listed)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a checksum of the places of those with a known form."""
    found = find_secrets(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).select("doc_id", F.col("secrets.spans").alias("s"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("s", lambda x: x["kind"] != "random")
    return found.select("doc_id", *(number(f.name) for f in FORMS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
