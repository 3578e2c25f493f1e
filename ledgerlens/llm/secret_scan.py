"""Finding secrets in texts by their form and by their randomness.

Keys of known form are matched by pattern. Any other long token that mixes
letters and digits goes through a battery of tests in its inferred encoding: are
its characters uniform over the alphabet, do high and low characters alternate
as they should, is each independent of the one before? A random token passes
with a p-value uniform between 0 and 1, an ordinary one close to 0. The share of
ordinary tokens above a p-value can thus be estimated from the whole corpus, for
each length on its own since short tokens tell less, and the threshold is set to
keep that share down.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.workspace import cut_lineage

#: Name in front of the value, then the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "random")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from narrow to wide; a token has the first whose alphabet holds it.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "lower_36": _DIGITS + _LOWER,
    "upper_36": _DIGITS + _UPPER,
    "base62": _UPPER + _LOWER + _DIGITS,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64_url": _UPPER + _LOWER + _DIGITS + "-_",
}
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Parts of a token that no encoding holds whole: it is split at the characters outside each of these alphabets.
PARTS = (r"[A-Za-z0-9]{20,}", r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")
_BINS = 20
_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``(start, end, value)`` of all matches in characters, end exclusive, leftmost and non-overlapping."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        F.arrays_zip(found.alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda before, match: F.struct(
            F.length(before).cast("long").alias("gap"), F.length(match["all"]).cast("long").alias("length"), match["value"].alias("value")
        ),
    )
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    return F.aggregate(steps, begin, add, lambda state: state["spans"])


def _if_any(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS))


def alphabet_of(token: Column) -> Column:
    """Alphabet of the token's encoding, null unless it mixes digits with letters."""
    found = F.lit(None).cast("string")
    for alphabet in reversed(ENCODINGS.values()):
        found = F.when(F.translate(token, alphabet, "") == "", alphabet).otherwise(found)
    return F.when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), found)


def _in_one_encoding(tokens: Column) -> Column:
    """The tokens, those with characters of both forms of base64 replaced by their parts, which may overlap."""

    def parts(token: Column) -> Column:
        found = [
            F.transform(
                matches(token["value"], pattern),
                lambda s: F.struct((token["start"] + s["start"]).alias("start"), (token["start"] + s["end"]).alias("end"), s["value"].alias("value")),
            )
            for pattern in PARTS
        ]
        return F.array_distinct(F.concat(*found))

    mixed = lambda t: t["value"].rlike("[+/]") & t["value"].rlike("[_-]")
    return F.flatten(F.transform(tokens, lambda t: F.when(mixed(t), parts(t)).otherwise(F.array(t))))


def _joined(spans: Column) -> Column:
    """Overlapping spans as one, so that no part of a secret is left out."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return (
            F.when(span["start"] < last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))
            .otherwise(F.concat(done, F.array(own))).cast(kind)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(kind), add)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above z, to about three digits."""
    return _once(z, lambda z: 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(500.0)))))


def _uniformity(token: Column, alphabet: Column, size: Column, n: Column) -> Column:
    """Chi-squared statistic of the character counts, made normal by its cube root."""
    squares = F.aggregate(
        F.split(alphabet, ""), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    freedom = size - 1
    spread = 2 / (9 * freedom)
    root = F.pow(F.greatest(squares * size / n - n, F.lit(0.0)) / freedom, F.lit(1 / 3))
    return _upper_tail((root - (1 - spread)) / F.sqrt(spread))


def _runs(token: Column, alphabet: Column, size: Column, n: Column) -> Column:
    """Runs of characters from the lower and the upper half of the alphabet."""
    half = F.floor(size / 2).cast("int")
    marks = F.concat(F.repeat(F.lit("L"), half), F.repeat(F.lit("H"), size.cast("int") - half))

    def test(halves: Column) -> Column:
        high = F.length(F.replace(halves, F.lit("L"), F.lit(""))).cast("double")
        changes = sum(n - F.length(F.replace(halves, F.lit(pair), F.lit(""))) for pair in ("LH", "HL")) / 2

        def compare(pairs: Column) -> Column:
            spread = F.sqrt(F.greatest(pairs * (pairs - n) / (n * n * (n - 1)), F.lit(1e-9)))
            return 2 * _upper_tail(F.abs((changes - pairs / n) / spread))

        return _once(_once(high, lambda high: 2 * high * (n - high)), compare)

    return _once(F.call_function("translate", token, alphabet, marks), test)


def _serial(token: Column, alphabet: Column, size: Column, n: Column) -> Column:
    """Product of each character's place in the alphabet with the next one's."""
    middle, variance = (size - 1) / 2, (size * size - 1) / 12

    def test(places: Column) -> Column:
        next_to = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: a * b)
        total = F.aggregate(next_to, F.lit(0.0), lambda total, x: total + x)
        return 2 * _upper_tail(F.abs(total) / (variance * F.sqrt(n - 1)))

    return _once(_once(middle, lambda middle: F.transform(F.split(token, ""), lambda c: F.position(c, alphabet) - 1 - middle)), test)


def randomness(token: Column, alphabet: Column) -> Column:
    """p-value of the battery: uniform for random tokens, near 0 for others."""

    def combine(sizes: Column) -> Column:
        tests = [test(token, alphabet, sizes["size"], sizes["n"]) for test in (_uniformity, _runs, _serial)]
        # Fisher's combination of the three
        half_sum = -sum(F.ln(F.greatest(p, F.lit(1e-200))) for p in tests)
        return _once(half_sum, lambda h: F.least(F.exp(-h) * (1 + h + h * h / 2), F.lit(1.0)))

    return _once(F.struct(F.length(alphabet).cast("double").alias("size"), F.length(token).cast("double").alias("n")), combine)


def _thresholds(tokens: DataFrame, false_share: float) -> dict[int, int]:
    """Lowest p-value bin of each class of tokens above which few are ordinary.

    A token counts once however often it occurs, since its copies share one p-value.
    """
    counts: dict[int, list[int]] = {}
    for row in tokens.select("kind", "bin", "hash").distinct().groupBy("kind", "bin").count().collect():  # classes and bins are few, whatever the corpus
        counts.setdefault(row.kind, [0] * _BINS)[row.bin] = row["count"]
    out = {}
    for kind, bins in counts.items():
        random_per_bin = sum(bins[_BINS // 2 :]) / (_BINS - _BINS // 2)
        for low in range(1, _BINS):  # the lowest bin fails the battery outright
            above = sum(bins[low:])
            ordinary = above - random_per_bin * (_BINS - low)
            # counts of small classes vary by chance, by about their root
            if above and ordinary <= false_share * above + math.sqrt(above):
                out[kind] = low
                break
    return out


def find_secrets(docs: DataFrame, false_share: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``, an array of ``(start, kind, end)`` in text order, one row per input row.

    Kinds are numbered as in :data:`KINDS`. ``assign`` is a name such as
    ``password`` with a value of 12 characters or more, ``access`` an access key
    id of 18, ``hex`` a run of 16 hexadecimal digits, and ``random`` any other
    token of 20 characters that looks random; at most about ``false_share`` of
    those are ordinary. A token that no encoding holds whole, such as a path with
    hyphens, is tested in parts of 20 characters or more; parts that overlap and
    look random are one secret. Positions count characters, end exclusive. A null or
    empty text has no secrets. Repeated rows are kept; other columns ignored.
    """
    text = F.col("text")
    lowered = F.lower(text)
    named = F.lit(False)
    for name in _ASSIGN_NAMES:
        named = named | lowered.contains(name)
    long_enough = lambda spans, least: F.filter(spans, lambda s: F.length(s["value"]) >= least)
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(
        "id",
        _if_any(named, long_enough(matches(text, ASSIGN, 2), 12)).alias("assign"),
        _if_any(text.contains("AKIA"), long_enough(matches(text, ACCESS), 18)).alias("access"),
        _if_any(text.rlike("[0-9a-f]{16}"), matches(text, "[0-9a-f]{16,}")).alias("hex"),
        _if_any(text.rlike(TOKEN), matches(text, TOKEN)).alias("tokens"),
    )
    coded = F.filter(
        F.transform(_in_one_encoding(F.col("tokens")), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value"), alphabet_of(t["value"]).alias("alphabet"))),
        lambda t: t["alphabet"].isNotNull(),
    )
    tested = found.withColumn("tokens", coded).withColumn(
        "tokens",
        F.transform(
            "tokens",
            lambda t: F.struct(
                t["start"].alias("start"), t["end"].alias("end"),
                # tokens of one alphabet and about the same length are judged together
                (F.length(t["alphabet"]) * 100 + F.floor(F.log2(F.length(t["value"])))).alias("kind"),
                F.least(F.floor(randomness(t["value"], t["alphabet"]) * _BINS), F.lit(_BINS - 1)).cast("int").alias("bin"),
                F.xxhash64(t["value"]).alias("hash"),
            ),
        ),
    )
    strip = lambda spans, kind: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    )
    slim = cut_lineage(
        tested.select("id", F.concat(strip("assign", 0), strip("access", 1), strip("hex", 2)).alias("known"), "tokens")
    )
    lowest = _thresholds(slim.select(F.explode("tokens").alias("token")).select("token.*"), false_share)
    passes = F.lit(False)
    if lowest:
        table = F.create_map(*(F.lit(x) for item in lowest.items() for x in item))
        random = F.filter("tokens", lambda t: F.coalesce(t["bin"] >= table[t["kind"]], passes))
    else:
        random = F.filter("tokens", lambda t: passes)
    return slim.select(F.col("id").alias(id_col), F.sort_array(F.concat("known", strip(_joined(random), 3))).alias("secrets"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those of known form."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*(F.lit(k) for k in KINDS))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
