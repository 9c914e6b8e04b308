"""Finding secrets: fixed formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token is reported when
the log-likelihood ratio of its characters, given the ones before, speaks for
random. All of it runs as built-in expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemlists.llm.rows import text_or_empty

#: kind: pattern, pattern's group that is measured, least length of it.
FORMATS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs of hexadecimal digits are never reported, so the pattern passes over them.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}+", 0, 16),
}
TOKEN_LEAST = 20
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+" % TOKEN_LEAST
#: A token is reported when random is e^12 times likelier: random strings are rare among long tokens.
LEAST_RATIO = 12.0
#: What an unseen pair counts: any can come in a random string, few in an identifier.
UNSEEN = {True: 1.0, False: 0.1}
_CODES = 128
BLOCK = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column, levels: int = 4) -> Column:
    """The sum of an array up to each of its entries, in time that grows with its length.

    Sums are taken within blocks of :data:`BLOCK` entries; what lies before each block comes from the
    blocks' totals in the same way. An array extended entry by entry would be copied at each step.
    """
    within = lambda part: F.transform(part, lambda _, i: F.aggregate(F.slice(part, 1, i + 1), F.lit(0), lambda a, b: a + b))
    if not levels:
        return _let(values, within)

    def placed(sums: Column) -> Column:
        totals = running_sums(F.transform(sums, lambda s: F.element_at(s, -1)), levels - 1)
        return _let(totals, lambda upto: F.flatten(F.transform(sums, lambda s, b: _let(
            F.coalesce(F.get(upto, b - 1), F.lit(0)), lambda before: F.transform(s, lambda x: x + before)))))

    def by_block(all_values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(all_values), F.lit(1)) - 1) / BLOCK).cast("int"))
        return _let(F.transform(numbers, lambda b: _let(F.slice(all_values, b * BLOCK + 1, BLOCK), within)), placed)

    return F.when(F.size(values) > 0, _let(values, by_block)).otherwise(F.array().cast("array<int>"))


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points.

    ``value`` is the given group; matches where it is shorter than ``least`` are left out.
    The lengths of the matches and of the text between them give their places.
    """
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)

    def placed(matches: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m))
        found = F.zip_with(matches, running_sums(steps), lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), value(m).alias("value")))
        return F.filter(found, lambda s: F.length(s["value"]) >= least) if least else found

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of ASCII characters, from (value, random) rows.

    Only the counts of pairs reach the driver: 2 x 128 x 128 at most. Counts of characters
    that tokens have are raised by :data:`UNSEEN`, so no pair is impossible.
    """
    chars = F.split("value", "")
    pairs = (samples.where(F.length("value") > 1)
             .select("random", F.explode(F.zip_with(F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars) - 1),
                                                    lambda a, b: F.ascii(a) * _CODES + F.ascii(b))).alias("pair"))
             .where(F.col("pair") < _CODES * _CODES)
             .groupBy("random", "pair").count())
    counts = {True: [0] * _CODES ** 2, False: [0] * _CODES ** 2}
    for random, pair, n in pairs.collect():
        counts[random][pair] = n
    used = [c for c in range(_CODES) if chr(c).isalnum() or chr(c) in "+/_-=."]
    ratio = [0.0] * _CODES ** 2
    for a in used:
        total = {k: sum(v[a * _CODES + b] + UNSEEN[k] for b in used) for k, v in counts.items()}
        for b in used:
            chance = {k: (v[a * _CODES + b] + UNSEEN[k]) / total[k] for k, v in counts.items()}
            ratio[a * _CODES + b] = round(math.log(chance[True] / chance[False]), 4)
    return ratio


def log_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier (natural logarithm) the random model makes ``value`` than the ordinary one."""
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        F.split(value, ""), start,
        lambda s, c: F.struct(F.ascii(c).alias("before"), (s["sum"] + F.when(s["before"] < 0, 0.0).otherwise(
            F.coalesce(F.get(table, s["before"] * _CODES + F.ascii(c)), F.lit(0.0)))).alias("sum")),
        lambda s: s["sum"])


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(value, random) from texts: values in fixed formats are random, other words of 12 letters or more are not."""
    body = text_or_empty(text)
    known = F.flatten(F.array(*(F.transform(spans(body, *f), lambda s: s["value"]) for f in FORMATS.values())))
    plain = F.regexp_extract_all(body, F.lit(r"(?<![A-Za-z0-9+/_-])[A-Za-z]{12,}+(?![A-Za-z0-9+/_-])"), F.lit(0))
    labelled = lambda values, random: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(random).alias("random")))
    return docs.select(F.explode(F.concat(labelled(known, True), labelled(plain, False))).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """``docs`` plus ``secrets``: an array of (start, place, kind, end), sorted by start, then kind.

    Kinds are those of :data:`FORMATS`, in order, and "random" for tokens that only the
    models report or that they confirm. start and end count code points; end is exclusive.
    A null or empty text has none. A column named secrets is replaced.
    """
    body = text_or_empty(text)

    def named(found: Column, place: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end")))

    found = [named(spans(body, *f), place, kind) for place, (kind, f) in enumerate(FORMATS.items())]
    tokens = F.filter(spans(body, TOKEN), lambda s: log_ratio(s["value"], model) >= LEAST_RATIO)
    return docs.withColumn("secrets", F.array_sort(F.concat(*found, named(tokens, len(FORMATS), "random"))))
