"""Personal data: fixed patterns, and identifiers learned from their context.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
form are found by pattern. Those seeds teach the words that tend to stand
before each kind ("call me on"), and such words then reveal identifiers in
unusual form, such as a phone number without its country code. Newly found
ones count as known in the next round, so they can confirm further contexts.

The corpus-wide part works on a graph of contexts and the identifiers seen
after them. A context is trusted for a kind when the lower confidence bound of
the share of its identifiers known to be of that kind is high, so a handful of
lucky hits isn't enough. After two words, an identifier that isn't known yet but
could be of the kind says little against them, and counts only ``DOUBT`` of one;
a single word ("on") stands before too many things for that.

The longest context with ``EVIDENCE`` different identifiers decides on what
follows it: "opened on" overrules "on". A value in several contexts is of a kind
if at least half of them say so.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.session import new_work_path

KINDS = ("email", "ip", "card", "phone")
TRUST = 0.7
DOUBT = 0.1
EVIDENCE = 20
Z = 1.96

_SPAN = "struct<kind: int, start: int, stop: int>"
_HINT = "struct<start: int, stop: int, value: string, kinds: int, known: int, contexts: array<string>>"
FOUND = f"spans array<{_SPAN}>, hints array<{_HINT}>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# What an identifier in unusual form can look like. Whole runs are matched; their
# length is judged afterwards.
_LOOSE_EMAIL = re.compile(r"(?<![^\s@<>\"])[^\s@<>\"]++@[^\s@<>\"]++")
_LOOSE_NUMBER = re.compile(r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}|\(?[0-9][0-9\x20().-]{4,}[0-9]")
_DATE = re.compile(r"[0-9]{1,2}([./-])[0-9]{1,2}\1(?:[0-9]{2}){1,2}|[0-9]{4}([./-])[0-9]{1,2}\2[0-9]{1,2}")
_BEFORE = 64

# A long value with digits given to something called a key, token, secret or password.
_SECRET = re.compile(r"(?i:key|token|secret|password|passwd)[\"']?\s?[:=]\s?[\"']?(?=[A-Za-z+/_=-]*[0-9])([A-Za-z0-9+/_=-]{16,})")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            found.append((start, domain.end()))
            free = domain.end()
    return found


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, stop) in code points, by kind and then by start; each kind's
    matches are leftmost and don't overlap, and one that fails its check is dropped."""
    spans = [(0, *s) for s in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _possible(value: str) -> int:
    """Kinds that an identifier in unusual form could be of, as bits."""
    if "@" in value:
        return int(len(value) <= 320 and value.index("@") <= 64)  # the longest that mail servers take
    if _DATE.fullmatch(value):
        return 0
    if ":" in value:
        return 2
    n = len(_digits(value))
    return 4 * (12 <= n <= 19) + 8 * (6 <= n <= 15)


def _contexts(text: str, start: int) -> list[str]:
    """The last word, and the last two, before a position."""
    size = _BEFORE
    while len(words := text[max(0, start - size) : start].lower().split()) < 3 and size < start:
        size *= 4
    return [" ".join(words[-k:]) for k in range(1, 1 + min(2, len(words)))]


def _find(text: str | None) -> dict:
    text = text or ""
    spans = known_spans(text)
    hints = [(s, e, k) for k, s, e in spans]
    if spans or "@" in text or _DIGIT.search(text):
        taken = sorted((s, e) for _, s, e in spans)
        i = 0
        loose = [*_LOOSE_NUMBER.finditer(text), *(_LOOSE_EMAIL.finditer(text) if "@" in text else ())]
        for m in sorted(loose, key=re.Match.start):
            while i < len(taken) and taken[i][1] <= m.start():
                i += 1
            if (i == len(taken) or taken[i][0] >= m.end()) and _possible(m[0]):
                hints.append((*m.span(), -1))
    return {
        "spans": [{"kind": k, "start": s, "stop": e} for k, s, e in spans],
        "hints": [
            {
                "start": s,
                "stop": e,
                "value": text[s:e].lower(),
                "kinds": _possible(text[s:e]) if k < 0 else 1 << k,
                "known": k,
                "contexts": _contexts(text, s),
            }
            for s, e, k in hints
        ],
    }


def find_known(text: Column) -> Column:
    """Struct of the spans found by pattern, and of every identifier with its context."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array((_find(x.as_py()) for x in texts), _ARROW)

    return find.asNondeterministic()(text)


_ARROW = pa.struct(
    [
        ("spans", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))),
        (
            "hints",
            pa.list_(
                pa.struct(
                    [
                        ("start", pa.int32()),
                        ("stop", pa.int32()),
                        ("value", pa.string()),
                        ("kinds", pa.int32()),
                        ("known", pa.int32()),
                        ("contexts", pa.list_(pa.string())),
                    ]
                )
            ),
        ),
    ]
)


def _lower_bound(hits: Column, n: Column) -> Column:
    """Wilson's lower bound of a share."""
    p = hits / n
    return (p + Z**2 / (2 * n) - Z * F.sqrt(p * (1 - p) / n + Z**2 / (4 * n * n))) / (1 + Z**2 / n)


def learn(hints: DataFrame, trust: float = TRUST) -> DataFrame:
    """(value, kind) of the identifiers that trusted contexts reveal.

    ``hints`` has ``value``, ``kinds``, ``known`` and ``contexts``. Scoring
    alternates between the two sides of the graph: contexts are scored by the
    known identifiers after them, then unknown identifiers after trusted
    contexts become known. It ends when a round finds nothing new. Both sides
    are aggregates, so a context with very many identifiers is no burden.
    """
    seen = hints.select("value", "kinds", "known", "contexts").distinct().checkpoint()
    links = seen.select(F.explode("contexts").alias("context"), "value", "kinds", "known").distinct().checkpoint()
    unknown = seen.where("known < 0")
    learned = unknown.select("value", F.lit(0).alias("kind")).limit(0)
    n_learned = 0
    while not unknown.isEmpty():
        kind = F.when(F.col("known") >= 0, F.col("known")).otherwise(F.col("kind"))
        doubt = F.when(F.col("context").contains(" "), DOUBT).otherwise(1.0)
        scores = []
        for k in range(len(KINDS)):
            others = F.sum(F.when(kind.isNull() & (F.getbit("kinds", F.lit(k)) == 1), doubt).otherwise(1.0))
            scores.append(F.struct(F.lit(k).alias("kind"), _lower_bound(F.count_if(kind == k), others).alias("score")))
        judged = (
            links.join(learned, "value", "left").groupBy("context").agg(F.count("*").alias("n"), F.array(*scores).alias("scores"))
        ).where(F.col("n") >= EVIDENCE)
        decided = (
            unknown.select("value", "kinds", "contexts", F.posexplode("contexts").alias("longer", "context"))
            .join(judged, "context")
            .groupBy("value", "kinds", "contexts")
            .agg(F.max_by("scores", "longer").alias("scores"))
        )
        votes = (
            decided.select("value", "kinds", F.inline("scores"))
            .where("getbit(kinds, kind) = 1")
            .groupBy("value", "kind")
            .agg(F.avg((F.col("score") >= trust).cast("int")).alias("share"), F.max("score").alias("score"))
            .where("share >= 0.5")
        )
        learned = votes.groupBy("value").agg(F.max_by("kind", F.struct("share", "score", "kind")).alias("kind")).checkpoint()
        before, n_learned = n_learned, learned.count()
        if n_learned <= before:
            break
    return learned


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One stored row per document: its id, its text's digest, spans and hints."""
    path = new_work_path(docs.sparkSession, "identifiers")
    text = F.col(text_col)
    docs.select(F.col(id_col).alias("doc_id"), F.md5(text).alias("digest"), find_known(text).alias("found")).select(
        "doc_id", "digest", "found.*"
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _revealed(scanned: DataFrame, trust: float) -> DataFrame:
    """(digest, more): the spans that context reveals, for each distinct text that has any."""
    hints = scanned.select("digest", F.inline("hints"))
    learned = learn(hints.select("value", "kinds", "known", "contexts"), trust)
    return (
        hints.where("known < 0")
        .join(learned, "value")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("kind", "start", "stop")).alias("more"))
    )


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trust: float = TRUST) -> DataFrame:
    """One row per document: ``doc_id``, ``known`` (spans found by pattern) and
    ``spans`` (those and the ones that context reveals), as arrays of (kind,
    start, stop) in code points, stop exclusive, by kind and start.

    A null text has none. Repeated rows and rows without an id each keep their row.
    """
    scanned = _scan(docs, id_col, text_col)
    every = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more")))
    return scanned.join(_revealed(scanned, trust), "digest", "left").select("doc_id", F.col("spans").alias("known"), every.alias("spans"))


def written_out(spans: Column) -> Column:
    """``kind:start:stop`` of every span, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["stop"])), ",")


def _redact(text: str | None, more: list | None) -> str | None:
    if not text:
        return text
    spans = [(s, e, KINDS[k]) for k, s, e in known_spans(text)] + [(m["start"], m["stop"], KINDS[m["kind"]]) for m in more or ()]
    if "=" in text or ":" in text:
        spans += [(*m.span(1), "secret") for m in _SECRET.finditer(text)]
    parts, free = [], 0
    for start, stop, kind in sorted(spans):
        if start >= free:
            parts += [text[free:start], f"<{kind}>"]
        free = max(free, stop)
    return "".join([*parts, text[free:]]) if parts else text


def redact(docs: DataFrame, trust: float = TRUST) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in angle
    brackets, secrets such as access tokens by ``<secret>``, and ``n_chars``, if there, set to the new length. Overlapping spans
    are replaced together. All other columns and rows stay as they are."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, more: pa.Array) -> pa.Array:
        return pa.array((_redact(t.as_py(), m.as_py()) for t, m in zip(texts, more)), pa.string())

    # Columns of any name may come in, so those added here must differ from all of them.
    digest, more = (name + "_" * max(map(len, docs.columns)) for name in ("digest", "more"))
    revealed = _revealed(_scan(docs, "doc_id", "text"), trust).withColumnsRenamed({"digest": digest, "more": more})
    joined = docs.join(revealed, F.md5("text") == F.col(digest), "left")
    cleaned = joined.withColumn("text", clean.asNondeterministic()(F.col("text"), F.col(more))).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
