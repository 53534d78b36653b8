"""Secrets in texts: known forms, and tokens that look random.

Three known forms are found by pattern: values assigned to names such as ``password``, cloud
access keys, and long lower-case hexadecimal numbers. Beyond these, every long unbroken token
is tested for randomness in the encoding it seems to use (hexadecimal, base 32 or 36 in either
case, base 62, or base 64):
a chi-squared test of how evenly the alphabet is used, a runs test of the symbols' upper and
lower half, and a test of serial correlation. The three p-values are combined by Fisher's
method. Declaring a token ordinary text is the discovery here; the Benjamini-Hochberg rule,
applied within bands of token length because longer tokens are easier to tell, bounds the
share of random tokens among those declared ordinary. The others are reported as ``random``.

All work is done by SQL functions. The rule needs only a histogram of p-values by length
band, of a fixed size.

Null and empty texts have no spans. Places are counted in code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")  # in the order in which ties are listed
ASSIGN = (
    r"((?i)password|passwd|secret|token|api_?key)(?-i)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE_CHARS = 12
# A run as long as it can be is one match, so a least length is the same as a later check.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
COVER = "\x01"  # stands for the characters of an assigned secret
COVERED_TOKEN = r"[A-Za-z0-9+/_\x01-]{20,}"
SPANS = "array<struct<start:int,end:int,found:string>>"
BLOCK = 256  # matches placed together

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
LENGTH_BANDS = (20, 24, 32, 48, 64, 128)  # least lengths
P_BINS = 400  # of equal width in -log10 p, twenty to a power of ten
FALSE_DISCOVERY_RATE = 0.05


def pieces(text: Column, pattern: str) -> Column:
    """``text`` cut after each non-overlapping match from the left, as ``(gap, found)``: a match and
    the text before it. The last piece has no match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(
        F.split(text, pattern, -1), found, lambda g, m: F.struct(g.alias("gap"), F.coalesce(m, F.lit("")).alias("found"))
    )


def _placed(at: Column, cut: Column) -> Column:
    """The places of the matches of pieces that start at ``at``."""
    return F.aggregate(
        cut,
        F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["gap"]) + F.length(p["found"])).alias("at"),
            F.concat(
                acc["spans"],
                F.array(
                    F.struct(
                        (acc["at"] + F.length(p["gap"])).alias("start"),
                        (acc["at"] + F.length(p["gap"]) + F.length(p["found"])).alias("end"),
                        p["found"].alias("found"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )


def matches(cut: Column) -> Column:
    """The matches of a text's :func:`pieces`, as an array of ``(start, end, found)``.

    Adding to an array copies it, so places are summed up in blocks: first the length of each
    block, then the places within it.
    """
    blocks = F.transform(F.sequence(F.lit(1), F.size(cut), F.lit(BLOCK)), lambda i: F.slice(cut, i, F.lit(BLOCK)))
    lengths = F.transform(
        blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["found"]))
    )
    starts = F.aggregate(lengths, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
    placed = F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda b, at: _placed(at, b)))
    return F.when(F.size(cut) == 1, F.array().cast(SPANS)).otherwise(F.filter(placed, lambda s: s["found"] != ""))


def _above(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (logistic fit, error below 0.0002)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def randomness(token: Column) -> Column:
    """Fisher's combined p-value of the test battery: small for ordinary text."""
    # Lower-case letters alone are how words are written; random base 32 or 36 rarely lacks a digit.
    encoding = (
        F.when(token.rlike("^[0-9a-fA-F]+$"), F.lit(ALPHABETS["hex"]))
        .when(token.rlike("^([A-Z2-7]+|(?=[a-z]*[2-7])[a-z2-7]+)$"), F.lit(ALPHABETS["base32"]))
        .when(token.rlike("^([A-Z0-9]+|(?=[a-z]*[0-9])[a-z0-9]+)$"), F.lit(ALPHABETS["base36"]))
        .when(token.rlike("^[A-Za-z0-9]+$"), F.lit(ALPHABETS["base62"]))
        .otherwise(F.lit(ALPHABETS["base64"]))
    )
    size = F.length(encoding)
    written = (
        F.when(size == 16, F.lower(token)).when(size <= 36, F.upper(token)).otherwise(F.translate(token, "-_", "+/"))
    )

    def battery(x: Column) -> Column:
        text, alphabet = x["text"], x["alphabet"]
        n, k = F.length(text).cast("double"), F.length(alphabet).cast("double")
        chars = F.split(text, "")
        counts = F.transform(F.array_distinct(chars), lambda c: n - F.length(F.replace(text, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        df = k - 1
        chi = F.greatest(k / n * squares - n, F.lit(0.0))
        # Wilson and Hilferty's cube root makes the statistic nearly normal.
        p_even = _above((F.pow(chi / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))

        centred = F.transform(chars, lambda c: F.position(c, alphabet) - (k + 1) / 2)
        pairs = F.zip_with(
            F.slice(centred, F.lit(1), F.size(centred) - 1),
            F.slice(centred, F.lit(2), F.size(centred) - 1),
            lambda a, b: F.struct(a.alias("a"), b.alias("b")),
        )
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
        p_runs = 2 * _above(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])
        p_serial = 2 * _above(F.abs(products) / (F.sqrt(n - 1) * (k * k - 1) / 12))

        half = -F.ln(p_even * F.least(p_runs, F.lit(1.0)) * F.least(p_serial, F.lit(1.0)))
        return F.exp(-half) * (1 + half + half * half / 2)  # chi-squared with six degrees of freedom

    one = F.array(F.struct(written.alias("text"), encoding.alias("alphabet")))
    return F.element_at(F.transform(one, battery), 1)


def length_band(length: Column) -> Column:
    return F.greatest(*[F.when(length >= b, F.lit(i)).otherwise(F.lit(0)) for i, b in enumerate(LENGTH_BANDS)])


def _p_bin(p: Column) -> Column:
    return F.least(F.floor(-20 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(P_BINS - 1)).cast("int")


def ordinary_limits(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Per length band, the least bin of ``-log10 p`` in which tokens are declared ordinary."""
    rows = (
        tokens.groupBy(length_band(F.length("found")).alias("band"), _p_bin(randomness(F.col("found"))).alias("bin"))
        .count()
        .collect()  # at most len(LENGTH_BANDS) * P_BINS rows
    )
    limits = {}
    for band in range(len(LENGTH_BANDS)):
        counts = {r["bin"]: r["count"] for r in rows if r["band"] == band}
        total, below = sum(counts.values()), 0
        limits[band] = P_BINS
        for b in sorted(counts, reverse=True):  # from the smallest p-values up
            below += counts[b]
            if 10 ** (-b / 20) <= rate * below / total:
                limits[band] = b
    return limits


def _is_secret(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGN_VALUE_CHARS


def _covered(cut: Column) -> Column:
    """The text of pieces, with every character of an assigned secret replaced by ``COVER``."""
    return F.array_join(
        F.transform(
            cut,
            lambda p: F.concat(
                F.translate(p["gap"], COVER, " "),
                F.when(_is_secret(p["found"]), F.repeat(F.lit(COVER), F.length(p["found"]))).otherwise(p["found"]),
            ),
        ),
        "",
    )


def _listed(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of ``(start, order, end, kind)`` sorted
    by start and then in the order of ``KINDS``."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tokens = texts.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("found"))
    limits = ordinary_limits(tokens)

    cut = texts.select("doc_id", *[pieces(F.col("text"), p).alias(k) for k, p in zip(KINDS, (ASSIGN, ACCESS, HEX))])
    cut = cut.withColumn("tokens", pieces(_covered(F.col("assign")), COVERED_TOKEN))
    found = cut.select(
        "doc_id",
        F.filter(matches(F.col("assign")), lambda s: _is_secret(s["found"])).alias("assign"),
        *[matches(F.col(c)).alias(c) for c in ("access", "hex", "tokens")],
    )
    limit = F.create_map(*[F.lit(x) for item in limits.items() for x in item])
    # Access keys and hexadecimal numbers lie within one token, so the token itself tells of them.
    random = F.filter(
        "tokens",
        lambda s: ~s["found"].rlike(f"{COVER}|{ACCESS}|{HEX}")
        & (_p_bin(randomness(s["found"])) < F.element_at(limit, length_band(F.length(s["found"])))),
    )
    columns = F.col("assign"), F.col("access"), F.col("hex"), random
    listed = [_listed(spans, order, kind) for order, (kind, spans) in enumerate(zip(KINDS, columns))]
    return found.select("doc_id", F.array_sort(F.concat(*listed)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)
