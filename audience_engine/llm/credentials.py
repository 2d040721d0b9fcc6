"""Credentials inside documents.

Three patterns find what looks like a secret by its form: values assigned to
names such as ``password``, access key ids, and long hexadecimal strings. For
strings without such a form there are two character models, of random strings
and of ordinary identifiers, each giving the probability of a character after
another one. A string counts as random if its log-likelihood ratio is high.

The models learn from labelled samples: by default, what the patterns find in
the documents against the ordinary words beside it.

Everything runs as Spark SQL. Places are counted in code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.tables import read

# Name, pattern, and what a match must have besides. Matches are taken from the left and never overlap.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               r"""(?i)^[a-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    "access": (r"AKIA[A-Z0-9]{16,}", ""),
    "hex": (r"[0-9a-f]{24,}", ""),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
# Strings that the character models judge.
STRING = r"[A-Za-z0-9+/_=\x01-]{20,}"
# What a pattern has found already: U+0001 stands for assigned values, the others consist of characters of such strings.
FOUND = "|".join([r"\x01", *(p for k, (p, _) in PATTERNS.items() if k != "assign")])
# Matches whose places are summed at once.
BLOCK = 256
# Mean log-likelihood ratio of a character, from which a string counts as random.
LEAST_RATIO = 0.5
# Weight of a character's own frequency beside the pairs seen.
PRIOR_PAIRS = 5
# Documents that the default samples come from, about.
SAMPLE_DOCUMENTS = 20_000


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(text: str, kind: str, pattern: str, wanted: str) -> str:
    """SQL for the ``(start, kind, stop, value)`` of all matches of ``pattern`` that also match ``wanted``.

    Places are summed within blocks of matches first and then over the blocks,
    as each step of a sum copies the places that it has found.
    """
    k, pattern, wanted = KINDS.index(kind), _quoted(pattern), _quoted(wanted)
    spans = "array<struct<start: int, kind: int, stop: int, value: string>>"
    in_block = f"""aggregate(slice(pieces, b * {BLOCK} + 1, {BLOCK}), (0 as stop, cast(array() as {spans}) as found),
        (a, x) -> if(x.m is null, a, struct(a.stop + x.gap + length(x.m) as stop, concat(a.found, array(struct(
            a.stop + x.gap as start, {k} as kind, a.stop + x.gap + length(x.m) as stop, x.m as value))) as found)))"""
    begins = """aggregate(blocks, array(0), (sums, x) -> concat(sums, array(element_at(sums, -1) + x.stop)))"""
    moved = f"""zip_with(blocks, slice({begins}, 1, size(blocks)), (x, begin) -> transform(x.found, f -> struct(
        f.start + begin as start, f.kind as kind, f.stop + begin as stop, f.value as value)))"""
    return f"""if({text} rlike {pattern}, filter(flatten(flatten(transform(array(transform(array(
        zip_with(split({text}, {pattern}), regexp_extract_all({text}, {pattern}, 0), (gap, m) -> (length(gap) as gap, m))),
        pieces -> transform(sequence(0, (size(pieces) - 1) div {BLOCK}), b -> {in_block}))[0]),
        blocks -> {moved}))), f -> f.value rlike {wanted}), cast(array() as {spans}))"""


def _without_assigned(text: str) -> str:
    """SQL for ``text`` with U+0001 for each character of an assigned value and its name, and nowhere else."""
    pattern, wanted = map(_quoted, PATTERNS["assign"])
    plain = f"translate({text}, char(1), char(2))"
    return f"""if({text} rlike {pattern}, array_join(zip_with(split({plain}, {pattern}), regexp_extract_all({plain}, {pattern}, 0),
        (gap, m) -> concat(gap, case when m is null then '' when m rlike {wanted} then repeat(char(1), length(m)) else m end)),
        ''), {plain})"""


def pattern_spans(text: str = "text") -> Column:
    """Places that the patterns find in a text column, as an array of ``(start, kind, stop, value)``."""
    return F.expr(f"concat({', '.join(_spans(text, k, p, w) for k, (p, w) in PATTERNS.items())})")


def labelled_strings(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value, secret``: pattern matches and ordinary words in about ``most`` of the documents, drawn by their id."""
    share = min(1.0, most / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(F.lit("secrets"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    found = drawn.where("text is not null").select(
        F.explode(pattern_spans()).alias("s")).select(
        F.regexp_extract("s.value", "[A-Za-z0-9+/_=-]+$", 0).alias("value"), F.lit(True).alias("secret"))
    words = drawn.select(F.explode(F.split("text", r"\s+")).alias("value")).where(
        "value rlike '^[A-Za-z_-]{8,}$'").select("value", F.lit(False).alias("secret"))
    return found.unionByName(words)


def character_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each ASCII character after each other one, from ``(value, secret)`` rows.

    A rare pair leans on how often its second character occurs at all, which
    itself counts once more than it was seen. With no samples every ratio is zero.
    """
    pairs = samples.select("secret", F.expr("""inline(transform(sequence(1, greatest(1, length(value) - 1)), i ->
        (ascii(substr(value, i, 1)) as a, ascii(substr(value, i + 1, 1)) as b)))"""))
    seen = {(r["secret"], r["a"], r["b"]): r["count"] for r in
            pairs.where("a between 1 and 127 and b between 1 and 127").groupBy("secret", "a", "b").count().collect()}
    chars = [c for c in range(128) if chr(c).isalnum() or chr(c) in "+/_=-"]
    ratios = [0.0] * (128 * 128)
    for secret, sign in ((True, 1), (False, -1)):
        after = {b: 1 + sum(seen.get((secret, a, b), 0) for a in chars) for b in chars}
        for a in chars:
            total = sum(seen.get((secret, a, b), 0) for b in chars) + PRIOR_PAIRS
            for b in chars:
                expected = PRIOR_PAIRS * after[b] / sum(after.values())
                ratios[a * 128 + b] += sign * math.log((seen.get((secret, a, b), 0) + expected) / total)
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``spans`` is an array of ``(start, kind, stop, value)`` in the order of
    ``start``, then of ``KINDS``. A random string is left out where a pattern
    has found something already. NULL and empty texts have none.
    """
    table = ",".join(f"{r:.4f}" for r in ratios)
    strings = _spans("rest", RANDOM, STRING, "[A-Za-z]")
    score = """aggregate(split(f.value, ''), (-1 as last, 0D as sum), (a, c) -> struct(ascii(c) as last,
        if(a.last < 0, 0D, a.sum + ratios[a.last * 128 + ascii(c)]) as sum), a -> a.sum / (length(f.value) - 1))"""
    known = F.lit(table).alias("t")
    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit(""))
                        .alias("text"))
            .select("doc_id", "text", F.expr(_without_assigned("text")).alias("rest"))
            .select("doc_id", pattern_spans().alias("found"), F.expr(strings).alias("strings"),
                    F.split(known, ",").cast("array<double>").alias("ratios"))
            .select("doc_id", F.expr(f"""array_sort(concat(found, filter(strings, f ->
                not f.value rlike {_quoted(FOUND)} and {score} >= {LEAST_RATIO})))""").alias("spans")))


def _joined(spans: str) -> str:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.stop)), ',')"


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in each stored document, with a checksum of those that the patterns find."""
    docs = read(spark, root, "documents", "doc_id", "text")
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = {KINDS.index(k)})))").alias(f"n_{k}") for k in PATTERNS]
    return find_secrets(docs, character_ratios(labelled_strings(docs))).select(
        "doc_id", *counts,
        F.expr(f"sha2({_joined(f'filter(spans, s -> s.kind < {len(PATTERNS)})')}, 256)").alias("base_sha256"),
        F.expr(_joined("spans")).alias("spans"))
