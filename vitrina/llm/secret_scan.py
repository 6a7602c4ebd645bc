"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to words such as "password", access key ids and long
hexadecimal strings. For other long strings, an encoding is inferred (hexadecimal,
base 32 or base 64) and three tests ask whether its characters could be random:
chi-squared uniformity over thirds of the alphabet, the number of runs above and
below its middle, and the correlation of neighbours. Fisher's method combines
them. Names, paths and words fail these tests; which failures count is decided by
the Benjamini-Hochberg rule over the whole corpus, for each class of lengths,
since a short string's test says less. What is left is reported as ``random``.

Everything is an expression on columns, so it runs inside Spark's JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import written

# In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX, LONG = r"AKIA[A-Z0-9]{12,}+", r"[0-9a-f]{32,}+", r"[A-Za-z0-9+/_-]{20,}+={0,2}"
# Strings without a digit are rated by an alphabet in the order of how common letters are in
# prose, so that long words, names in code and paths fail each of the tests.
ENCODINGS = {
    r"^[0-9]+$": "0123456789",
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Za-z+/_-]+=*$": "-_/eEtTaAoOiInNsSrRhHlLdDcCuUmMfFpPgGwWyYbBvVkKxXjJqQzZ+",
    r"^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[A-Za-z0-9_-]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    r"^.*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Share of false alarms allowed among strings ruled out, and the least p-value of a reported one.
FALSE_DISCOVERIES, LEAST_P = 0.05, 0.01
LENGTH_CLASSES = [32, 64]
REDACTED = "<secret>"


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) in code points, leftmost first; empty without a match.

    The pieces between matches and the matches themselves add up to the places.
    """
    none = F.expr("array(struct(0 as start, 0 as end, '' as match))")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(found: Column, piece: Column) -> Column:
        start = F.element_at(found, -1)["end"] + F.length(piece["gap"])
        return F.array_append(found, F.struct(start.alias("start"), (start + F.length(piece["match"])).alias("end"), piece["match"].alias("match")))

    placed = F.aggregate(F.filter(pieces, lambda p: p["match"].isNotNull()), none, add)
    return F.when(text.rlike(pattern), F.slice(placed, 2, F.size(placed) - 1)).otherwise(F.slice(none, 1, 0))


def _two_sided(z: Column) -> Column:
    """Probability of a normal value at least as far from zero (within 0.0002)."""
    x = F.least(F.abs(z), F.lit(8.0))
    return F.lit(2.0) / (1 + F.exp(1.5976 * x + 0.07056 * x * x * x))


def randomness(text: Column, alphabet: str) -> Column:
    """P-value of the hypothesis that the characters are drawn evenly from the alphabet."""
    size = len(alphabet)
    values = F.transform(F.split(F.rtrim(F.translate(text, "=", " ")), ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    values = F.filter(values, lambda v: v >= 0)

    def tests(v: Column) -> Column:
        n = F.size(v).cast("double")
        gaps = F.greatest(n - 1, F.lit(1.0))
        edges = [0, size // 3, 2 * size // 3, size]

        def excess(low: int, high: int) -> Column:
            expected = n * (high - low) / size
            return F.pow(F.size(F.filter(v, lambda x: (x >= low) & (x < high))) - expected, F.lit(2.0)) / expected

        chi = reduce(lambda a, b: a + b, map(excess, edges, edges[1:]))
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        half, mean, spread = size / 2, (size - 1) / 2, (size * size - 1) / 12
        turns = F.size(F.filter(pairs, lambda p: (p["a"] < half) != (p["b"] < half)))
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean))
        ps = [F.exp(-chi / 2), _two_sided((turns - gaps / 2) / F.sqrt(gaps / 4)), _two_sided(products / spread / F.sqrt(gaps))]
        half_x = -reduce(lambda a, b: a + b, [F.log(F.greatest(p, F.lit(1e-12))) for p in ps])
        return F.exp(-half_x) * (1 + half_x + half_x * half_x / 2)  # chi-squared with six degrees of freedom

    return F.element_at(F.transform(F.array(values), tests), 1)


def _length_class(length: Column) -> Column:
    return reduce(lambda a, b: a + b, [F.when(length >= n, 1).otherwise(0) for n in LENGTH_CLASSES])


def _candidates(text: Column) -> Column:
    """Long strings, their length class and p-value."""
    def rated(m: Column) -> Column:
        p = reduce(lambda rest, e: F.when(m["match"].rlike(e[0]), randomness(m["match"], e[1])).otherwise(rest), reversed(ENCODINGS.items()), F.lit(0.0))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), _length_class(m["end"] - m["start"]).alias("size_class"), p.alias("p"))

    return F.transform(_matches(text, LONG), rated)


def _of_kind(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end")))


def scanned(docs: DataFrame) -> DataFrame:
    """``docs`` with the array columns ``_known`` (start, rank of kind, end) and ``_long``."""
    text = F.coalesce("text", F.lit(""))
    known = [
        F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= 8),
        _matches(text, ACCESS),
        _matches(text, HEX),
    ]
    return docs.withColumns({"_known": F.concat(*(_of_kind(m, rank) for rank, m in enumerate(known))), "_long": _candidates(text)})


def rejection_limits(long_strings: DataFrame) -> list[float]:
    """For each length class, the largest p-value that the Benjamini-Hochberg rule rejects.

    P-values are counted in fine steps of their logarithm, so the driver and the
    window see a bounded table however many strings there are.
    """
    step = F.floor(F.log(F.greatest("s.p", F.lit(1e-15))) * 50).cast("int")
    counts = long_strings.select(F.explode("_long").alias("s")).groupBy("s.size_class", step.alias("step")).count()
    whole = Window.partitionBy("size_class")
    upto = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    p = F.exp((F.col("step") + 1) / 50)
    rows = (
        counts.select("size_class", p.alias("p"), (F.sum("count").over(upto) / F.sum("count").over(whole)).alias("share"))
        .where(F.col("p") <= FALSE_DISCOVERIES * F.col("share"))
        .groupBy("size_class").agg(F.max("p").alias("p")).collect()
    )
    limits = {r["size_class"]: r["p"] for r in rows}
    return [limits.get(c, 0.0) for c in range(len(LENGTH_CLASSES) + 1)]


def _all_spans(limits: list[float]) -> Column:
    limit = F.array(*(F.lit(max(x, LEAST_P)) for x in limits))
    random = F.filter("_long", lambda s: s["p"] > F.element_at(limit, s["size_class"] + 1))
    return F.array_sort(F.concat("_known", _of_kind(random, KINDS.index("random"))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets in every text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: spans are
    ``kind:start:end`` joined by commas, in code points with the end excluded;
    ``base_sha256`` is the hash of those of the three known forms. A null text counts
    as empty; repeated rows are searched each for itself; an empty table gives no rows.
    """
    found = written(scanned(docs.select("doc_id", "text")).select("doc_id", "_known", "_long"), "secrets")
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    n = lambda rank: F.size(F.filter("_known", lambda s: s["kind"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *(n(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])),
        F.sha2(told(F.array_sort("_known")), 256).alias("base_sha256"),
        told(_all_spans(rejection_limits(found))).alias("spans"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with every secret in ``text`` replaced.

    ``n_chars``, where there is such a column, follows the text. A null text stays null.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("others")  # out of the way of the columns below
    marked = written(scanned(docs.select(others, "text")), "scanned")
    spans = _all_spans(rejection_limits(marked))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.lit(REDACTED))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], more).otherwise(done["out"]).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text")))
    text = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, cut, rest)).otherwise(F.col("text"))
    clean = marked.withColumn("_spans", spans).withColumn("text", text)
    own = {c: F.col("text") if c == "text" else F.col("others").getField(c) for c in docs.columns}
    if "n_chars" in own:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(column.alias(c) for c, column in own.items()))
