"""Secret scan: known credential shapes plus strings of high local entropy.

Candidate strings are scanned with a sliding window per character class. The
window's Shannon entropy follows from symbol counts that change by one symbol
in and one symbol out at each step, so a long string costs linear time.
"""

from __future__ import annotations

import math
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
HEX_DIGITS = re.compile(r"[0-9a-fA-F]{20,}")
# Character classes with the bits per symbol that 99 of 100 random windows of the class reach.
CLASSES = (
    (HEX_DIGITS, 3.0),
    (re.compile(r"[A-Z]{20,}"), 3.2),
    (re.compile(r"[a-z]{20,}"), 3.2),
    (re.compile(r"[A-Z2-7]{20,}"), 3.34),
    (re.compile(r"[A-Z0-9]{20,}"), 3.4),
    (re.compile(r"[a-z0-9]{20,}"), 3.4),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.64),
)
# Parts of strings that look random but are public: a documented sample key, alphabets, placeholders and numbers.
ALLOWED = (
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"(?i)abcdefghij", r"0123456789", r"(?i)example", r"(?i)placeholder", r"(?i)changeme", r"^[0-9_=-]+$",
)
# Score (see word_scores) that 99 of 100 random windows stay below; identifiers and words lie above.
MOST_LIKE_WORDS = 3
# Pairs of letters that are frequent in words of European languages.
PAIRS = frozenset(
    """th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be
    ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts
    mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do
    uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl du ga qu ue ff ba ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu
    br bi pt ak pu ui rg ib tl ny ki rk ys ob mm fu ph og ms ye ud mb ip ub oi rl gu dr hr cc tw ft wn nu af hu nn eo vo rv nf xp gn sm fl iz ok""".split()
)


SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
)


def word_scores(string: str) -> list[float]:
    """Running sum over the pairs of letters that end at each place: 0.5 for one frequent in words, else -0.5."""
    lower = string.lower()
    pairs = (a + b for a, b in zip(lower, lower[1:]))
    return [0.0, *accumulate((p in PAIRS) - 0.5 if p.isalpha() else 0.0 for p in pairs)]


def random_windows(string: str, threshold: float, window: int = WINDOW, words: bool = True) -> list[tuple[int, int]]:
    """Merged spans of ``string`` covered by windows whose entropy reaches ``threshold``.

    Without ``words``, windows whose letters follow each other as in words are left out.
    """
    if len(string) < window:
        return []
    # Entropy is log2(window) - sum(n * log2 n) / window over the symbol counts n.
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 2)]
    most = (math.log2(window) - threshold) * window + 1e-9
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    scores = None if words else word_scores(string)
    for end, symbol in enumerate(string, 1):
        n = counts.get(symbol, 0)
        counts[symbol] = n + 1
        total += weight[n + 1] - weight[n]
        if end > window:
            old = string[end - window - 1]
            n = counts[old]
            counts[old] = n - 1
            total += weight[n - 1] - weight[n]
        start = end - window
        if start >= 0 and total <= most and (scores is None or scores[end - 1] - scores[start] <= MOST_LIKE_WORDS):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def random_spans(string: str) -> list[tuple[int, int]]:
    """Spans of ``string`` that look random in any character class, overlapping ones united."""
    spans: list[tuple[int, int]] = []
    for symbols, threshold in CLASSES:
        for run in symbols.finditer(string):
            windows = random_windows(run[0], threshold, words=symbols is HEX_DIGITS)
            spans += [(start + run.start(), end + run.start()) for start, end in windows]
    united: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if united and start <= united[-1][1]:
            united[-1] = (united[-1][0], max(end, united[-1][1]))
        else:
            united.append((start, end))
    return united


def scan(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end), by start, then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    covered = [(start, end) for _, start, end in found]
    for candidate in CANDIDATE.finditer(text):
        first, last = candidate.span()
        public = [(first + m.start(), first + m.end()) for m in allowed.finditer(candidate[0])]
        known = [(a, b) for a, b in covered if a < last and first < b]
        for begin, stop in [*sorted(public + known), (last, last)]:
            found += [("entropy", first + a, first + b) for a, b in random_spans(text[first:begin])]
            first = max(first, stop)
    order = {kind: i for i, kind in enumerate((*KINDS, "entropy"))}
    return sorted(found, key=lambda x: (x[1], order[x[0]]))


def secret_spans(text: Column, allow: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of ``text`` as an array of (kind, start, end, value).

    Offsets count code points, the end is exclusive. ``allow`` holds patterns
    of strings that the entropy scan must not report, while it still scans what
    stands around them; the three known shapes are always reported. A null or empty text has an empty array.
    """
    pattern = "|".join(f"(?:{p.removeprefix('(?i)')})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allow)

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        allowed = re.compile(pattern or r"(?!)")
        return pa.array(
            [
                [{"kind": k, "start": a, "end": b, "value": t[a:b]} for k, a, b in scan(t, allowed)]
                for t in (x.as_py() for x in texts)
            ],
            _ARROW_SPANS,
        )

    return spans(text)


def find_secrets(docs: DataFrame, allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with a column ``secrets`` (see :func:`secret_spans`); an input
    column of that name is replaced. Rows scan independently, without a shuffle."""
    return docs.withColumn("secrets", secret_spans(F.col("text"), allow))


def secret_summary(docs: DataFrame) -> DataFrame:
    """One row per document: secrets per known shape, a digest of their places, all spans."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.concat_ws(",", F.transform(known, place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("secrets", place)).alias("spans"),
    )
