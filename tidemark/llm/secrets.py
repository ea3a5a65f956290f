"""Finding and blanking secrets in texts.

Patterns find secrets that announce themselves: assigned passwords and tokens, access keys, long
hexadecimal runs.  Other keys look like nothing but random characters, so two character Markov models,
one of random strings and one of ordinary identifiers, are learned from labelled samples; a token whose
transitions are so much likelier under the first that they outweigh how rare keys are is a secret too.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import any_names


class Pattern(NamedTuple):
    """A kind of secret; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "(?<![0-9a-f])[0-9a-f]{24,}"),
)
#: Tokens for the models to judge: all with a letter; shorter ones look like abbreviations as much as like keys.
TOKEN = Pattern("random", "(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
#: Log odds that a token is an ordinary one, before its characters are looked at: a million to one.
ORDINARY = math.log(1e6)
#: Characters of tokens, after a mark for the token's start.
LETTERS = "^ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Random strings drawn for training.
SAMPLE_STRINGS = 5_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def spans(text: Column, pattern: Pattern, judge: Callable[[Column], Column] = lambda _: F.lit(True)) -> Column:
    """``kind, start, end, value`` of the leftmost non-overlapping matches that count and that ``judge``
    accepts, in code points."""
    whole, part = (F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(g)) for g in (0, pattern.group))
    gaps = F.transform(F.split(text, pattern.regex, -1), lambda x: F.length(x))
    none = F.array().cast(f"array<{SPAN}>")

    def step(walked: Column, match: Column) -> Column:
        start = walked["at"] + match["gap"]
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(F.lit(pattern.kind).alias("kind"), start.alias("start"), end.alias("end"), match["whole"].alias("value"))
        counts = F.coalesce(F.length(match["part"]) >= pattern.least, F.lit(False)) & judge(match["whole"])
        return F.struct(end.alias("at"), F.when(counts, F.concat(walked["found"], F.array(span))).otherwise(walked["found"]).alias("found"))

    walked = F.aggregate(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part")),
                         F.struct(F.lit(0).alias("at"), none.alias("found")), step)
    return F.when(text.rlike(pattern.regex), walked["found"]).otherwise(none)


class RandomStrings(NamedTuple):
    """Log-likelihood ratio, random string to identifier, of each character after each other."""

    ratios: list[float]

    def score(self, token: Column) -> Column:
        """Log-likelihood ratio of the whole token; above 0, its characters are likelier random."""
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(F.concat(F.lit("^"), token), ""), lambda c: F.position(c, F.lit(LETTERS)))
        return let(F.filter(codes, lambda c: c > 0), lambda c: F.aggregate(
            F.slice(c, 2, F.size(c)), F.struct(F.element_at(c, 1).alias("last"), F.lit(0.0).alias("sum")),
            lambda a, x: F.struct(x.alias("last"), (a["sum"] + F.element_at(table, (a["last"] - 1) * len(LETTERS) + x)).alias("sum")),
            lambda a: a["sum"]))


def learn(samples: DataFrame) -> RandomStrings:
    """Learn both models from samples: ``text``, ``random``, whether it is a random string, and ``times`` seen."""
    token = F.concat(F.lit("^"), F.col("text"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: F.substring(token, i, F.lit(2)))
    counted = (samples.where("random is not null and length(text) > 0").select(F.explode(pairs).alias("pair"), "random", "times")
               .where(F.col("pair").rlike(r"^[\^A-Za-z0-9+/_=-]{2}$")).groupBy("pair", "random").agg(F.sum("times").alias("times")))
    size = len(LETTERS)
    seen = {True: [0] * size * size, False: [0] * size * size}
    for row in counted.collect():  # two rows for each pair of letters at most
        seen[row.random][LETTERS.index(row.pair[0]) * size + LETTERS.index(row.pair[1])] = row.times

    def logs(table: list[int]) -> list[float]:
        total = sum(table)
        # As if each character were seen ten times more: in few samples, one not yet seen is a weak sign.
        alone = [(sum(table[b::size]) + 10) / (total + 10 * size) for b in range(size)]
        after = [sum(table[a * size:(a + 1) * size]) for a in range(size)]
        # Pairs seen rarely lean on how common the second character is.
        return [math.log((table[a * size + b] + 5 * alone[b]) / (after[a] + 5)) for a in range(size) for b in range(size)]
    return RandomStrings([r - o for r, o in zip(logs(seen[True]), logs(seen[False]), strict=True)])


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples to learn from: tokens of all documents with their announced secrets taken out, and each written twice as one identifier, as ordinary ones; digests written in hexadecimal and two
    base-64 forms, as random ones."""
    plain = F.col("text")
    for p in PATTERNS:
        plain = F.regexp_replace(plain, p.regex, " ")
    ordinary = docs.select(F.col(text).alias("text")).select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("text"))
    word = F.col("text")
    joined = [F.concat(F.initcap(word), F.initcap(word)), *[F.concat(word, F.lit(c), word, F.lit(2 * c)) for c in "+/_=-"]]
    forms = F.array(F.struct(word.alias("text"), F.col("count").alias("times")), *[F.struct(j.alias("text"), F.lit(1).cast("long").alias("times")) for j in joined])
    ordinary = ordinary.groupBy("text").count().select(F.inline(forms))
    digest = F.sha2(F.col("id").cast("string"), 256)
    code = F.base64(F.unhex(digest))
    drawn = docs.sparkSession.range(SAMPLE_STRINGS).select(F.explode(F.array(digest, code, F.translate(code, "+/=", ""))).alias("text"), F.lit(1).cast("long").alias("times"))
    return ordinary.withColumn("random", F.lit(False)).unionByName(drawn.withColumn("random", F.lit(True)))


@any_names
def scan(docs: DataFrame, model: RandomStrings, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end, value`` by start, then kind in the patterns' order.

    ``random`` spans come from the models and never overlap those of the patterns.  Positions count code
    points and ends are exclusive.  A null or empty text has an empty array; every row stays, and a column
    already named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(*kept, *[spans(content, p).alias(f"_{p.kind}") for p in PATTERNS],
                        spans(content, TOKEN, lambda value: model.score(value) > ORDINARY).alias("_random"))

    def ranked(found: str | Column, rank: int) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s.alias("s")))

    announced = F.concat(*[ranked(f"_{p.kind}", k) for k, p in enumerate(PATTERNS)])
    held = found.select(*kept, "_random", announced.alias("_base"))
    alone = F.filter("_random", lambda s: ~F.exists(
        F.col("_base"), lambda b: (b["s"]["start"] < s["end"]) & (s["start"] < b["s"]["end"])))
    every = F.concat("_base", ranked(alone, len(PATTERNS)))
    found = held.select(*kept, F.transform(F.array_sort(every), lambda x: x["s"]).alias("secrets"))
    # A generator of one row keeps filters on what was found from running every pattern again.
    return found.select(*kept, F.inline(F.array(F.struct("secrets"))))


def blank(scanned: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mark``, overlapping ones by a single mark."""
    whole = F.col(text)

    def step(a: Column, s: Column) -> Column:
        fresh = s["start"] >= a["at"]
        piece = F.concat(F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(fresh, F.concat(a["out"], piece)).otherwise(a["out"]).alias("out"))

    blanked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                          lambda a: F.concat(a["out"], F.substring(whole, a["at"] + 1, F.length(whole))))
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, blanked).otherwise(whole))
