"""Secrets in text: credentials by their form, and other keys by how random they look.

Strings that no pattern names are put to a battery of randomness tests.  A string is reported
if it passes as random and if written words or numbers would hardly ever look like it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: What the tests look at: 20 or more characters of an encoding, with a letter among them.
UNNAMED = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Expected share of false finds among the strings reported as random.
FALSE_DISCOVERY_RATE = 0.01
#: A random string fails one of the tests for randomness once in about 5,000 times.
_LIMIT = 3.9
#: Written text: chance that two of its characters are the same, and that three are; chance
#: that a character is of another class (digit, capital, small letter) than the one before;
#: correlation of neighbours when digits, capitals and small letters are put in this order;
#: chance that of two neighbouring letters just one is a vowel.
_SAME, _SAME_THREE, _CHANGE, _CORRELATION, _VOWEL_CHANGE = 0.065, 0.0055, 0.15, 0.5, 0.6

_DIGITS, _CAPITALS, _SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SYMBOLS = _DIGITS + _CAPITALS + _SMALL + "+/-_"
_SPAN = "array<struct<start:int,end:int,kind:int>>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the matches whose ``group`` has at least ``least`` characters.

    The text between matches and the matches themselves take turns, so their lengths add up
    to each match's place, in code points.
    """
    found = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
                                           F.length(x["part"]).alias("part")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["part"] >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(_SPAN))


def named_spans(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys and hexadecimal keys."""
    return F.concat(_matches(text, ASSIGNMENT, 0, group=2, least=6), _matches(text, ACCESS_KEY, 1),
                    _matches(text, HEX_KEY, 2))


def randomness(key: Column) -> Column:
    """The test battery for one string: ``stratum``, and ``surprise`` for a string that may be random.

    The encoding is inferred from the characters: hexadecimal, base 32, or else all symbols of
    the classes present (digits, capitals, small letters, and two more for ``+/`` or ``-_``).
    Three figures are taken: how evenly its symbols are used (chi-squared), how often the class
    of character changes (runs), and how neighbours correlate (serial correlation).  In letters
    alone, changes between vowels and consonants are counted too; classes tell nothing about
    letters of one case.  If any figure is out of the question for a random string,
    ``surprise`` is 0.  Else it is minus the decimal logarithm of a bound on the chance that
    written text deviates as far from its own habits.  A stratum holds strings of one encoding
    and similar length.
    """
    n = F.length(key).cast("double")
    has = lambda symbols: key.rlike(f"[{symbols}]").cast("double")
    digits, capitals, small = has("0-9"), has("A-Z"), has("a-z")
    alone, one_case = digits == 0, capitals + small == 1
    one_class = alone & one_case
    hexadecimal = key.rlike("^([0-9a-f]+|[0-9A-F]+)$") & ~alone
    base_32 = key.rlike("^([A-Z2-7]+|[a-z2-7]+)$") & ~alone
    plain_size = 10 * digits + 26 * (capitals + small)
    size = F.when(hexadecimal, 16.0).when(base_32, 32.0).otherwise(plain_size + 2 * has("+/_-"))
    letters = F.filter(F.split(key, ""), lambda c: c != "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(key, c, F.lit(""))), F.lit(2.0)))
    chi = size / n * squares - n
    even = (chi - (size - 1)) / F.sqrt(2 * (size - 1))
    written = n + n * (n - 1) * _SAME
    spread = F.sqrt(2 * n * (n - 1) * _SAME * (1 - _SAME) + 4 * n * n * n * (_SAME_THREE - _SAME ** 2))

    plain = F.regexp_replace(key, "[^A-Za-z0-9]", "")
    m = F.greatest(F.length(plain) - 1, F.lit(1)).cast("double")
    runs = lambda classes: F.length(F.regexp_replace(classes, r"(.)\1*", "$1")) - 1.0
    # Letters of one case never change class, nor are they expected to.
    off = lambda count, chance: (count - m * chance) / F.sqrt(F.greatest(m * chance * (1 - chance), F.lit(1e-9)))
    changes = runs(F.translate(plain, _DIGITS + _CAPITALS + _SMALL, "0" * 10 + "A" * 26 + "a" * 26))
    change = F.when(hexadecimal, 2 * 10 * 6 / 256).when(base_32, 2 * 26 * 6 / 1024).otherwise(
        1 - (10 ** 2 * digits + 26 ** 2 * (capitals + small)) / (plain_size * plain_size))
    vowel_changes = runs(F.translate(F.lower(plain), _SMALL, "".join("a" if c in "aeiou" else "b" for c in _SMALL)))

    # Sums over the symbols' numbers, and over products of neighbours, in one pass.
    number = lambda c: F.instr(F.lit(_SYMBOLS), c).cast("double")
    sums = lambda last, total, squared, products: F.struct(
        last.alias("last"), total.alias("total"), squared.alias("squared"), products.alias("products"))
    serial = F.aggregate(
        F.transform(letters, number), sums(*[F.lit(0.0)] * 4),
        lambda s, v: sums(v, s["total"] + v, s["squared"] + v * v, s["products"] + s["last"] * v),
        lambda s: F.coalesce(F.try_divide(
            s["products"] - s["total"] / n * (2 * s["total"] - number(F.substring(key, 1, 1)) - s["last"])
            + (n - 1) * F.pow(s["total"] / n, F.lit(2.0)),
            s["squared"] - s["total"] * s["total"] / n), F.lit(1.0)))

    random = ((even < _LIMIT) & (F.abs(off(changes, change)) < _LIMIT)
              & (~alone | (F.abs(off(vowel_changes, 2 * 5 * 21 / 26 ** 2)) < _LIMIT))
              & (F.abs(serial) * F.sqrt(n) < _LIMIT))
    by_class = F.when(one_class, 0.0).otherwise(off(changes, _CHANGE) + (_CORRELATION - serial) * F.sqrt(n))
    by_vowels = F.when(alone, -off(vowel_changes, _VOWEL_CHANGE)).otherwise(0.0)
    figures = F.when(one_class, 2.0).when(alone, 4.0).otherwise(3.0)
    unlike_text = ((written - squares) / spread + by_class + by_vowels) / F.sqrt(figures)
    # exp(-z * z / 2) / 2 bounds the tail of the normal distribution beyond z.
    surprise = (F.pow(F.greatest(unlike_text, F.lit(0.0)), F.lit(2.0)) / 2 + 0.6931) / 2.302585
    return F.struct(
        (size.cast("int") * 100 + F.least(F.log2(n / 20) * 2, F.lit(99.0)).cast("int")).alias("stratum"),
        F.when(random, surprise).otherwise(0.0).alias("surprise"))


def _unnamed(text: Column, named: Column) -> Column:
    """Spans of strings to test that touch no named span, with their test results."""
    apart = F.filter(_matches(text, UNNAMED, 3), lambda x: ~F.exists(
        named, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    keys = F.transform(apart, lambda x: F.struct(
        x.alias("span"), F.substring(text, x["start"] + 1, x["end"] - x["start"]).alias("key")))
    return F.transform(keys, lambda x: F.struct(x["span"].alias("span"), randomness(x["key"]).alias("test")))


def discovery_limits(tested: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, float]:
    """For each stratum, the least ``surprise`` to report, by the Benjamini-Hochberg rule.

    ``tested`` has a row per string with ``stratum`` and ``surprise``.  Strings are counted by
    tenths of ``surprise``, at most 1,000 for each of at most 1,000 strata, so what reaches the
    driver has a fixed bound.  Each stratum is held to ``rate`` by itself: long strings, which
    are easy to tell apart, don't make room for errors among short ones.
    """
    tenths = F.least(F.floor(F.col("surprise") * 10), F.lit(1000))
    counts = tested.groupBy("stratum", tenths.alias("tenths")).count().collect()
    limits = {}
    for stratum in {row["stratum"] for row in counts}:
        own = sorted(((row["tenths"], row["count"]) for row in counts if row["stratum"] == stratum), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for value, n in own:
            so_far += n
            if value > 0 and 10 ** (-value / 10) * total <= rate * so_far:
                limits[stratum] = value / 10
    return limits


def find_secrets(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """The secrets of each whole text.

    Returns one row per row of ``docs``: ``row`` (a struct of its columns, whatever their
    names), ``named`` (spans found by their form) and ``spans`` (these and the strings found
    by the tests), each by start, then kind.  A span has ``start`` and ``end`` in code points,
    end exclusive, and ``kind``, an index into ``KINDS``.  A NULL or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
             .withColumn("named", named_spans(text))
             .withColumn("unnamed", F.when(text.rlike(UNNAMED), _unnamed(text, F.col("named")))))
    limits = discovery_limits(found.select(F.explode("unnamed.test").alias("test")).select("test.*"), rate)
    reported = lambda x: F.lit(False)
    if limits:
        least = F.create_map(*[F.lit(v) for item in limits.items() for v in item])
        reported = lambda x: x["test"]["surprise"] >= F.try_element_at(least, x["test"]["stratum"])
    random = F.transform(F.filter(F.coalesce("unnamed", F.array()), reported), lambda x: x["span"])
    listed = lambda spans: F.array_sort(spans, lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))
    return found.select("row", listed(F.col("named")).alias("named"),
                        listed(F.concat("named", random)).alias("spans"))


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every stretch that spans cover replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, x: Column) -> Column:
        before = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.when(x["end"] <= state["at"], state).otherwise(F.struct(
            x["end"].alias("at"),
            F.when(x["start"] < state["at"], state["out"]).otherwise(
                F.concat(state["out"], before, F.lit(mask))).alias("out")))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spans of secrets in all documents, with counts by kind and a digest of the named ones."""
    kinds = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("named", lambda x: x["kind"] == kind)).cast("long")
    found = find_secrets(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), F.sha2(written(F.col("named")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
