"""Personal data in texts: exact rules, and a learned tagger for the forms they miss.

The rules find well-formed e-mail addresses, IP addresses, payment cards with a
valid check digit and international phone numbers. The tagger adds others, such
as phone numbers without a country code, addresses with blanks around their
marks, and numbers that stand so close to others that the rules read them as
one. A card number always needs its check digit. All of these hold a digit or an
``@``, so windows are laid over every stretch of text near one; text further
away is read only if a span reaches there: where one touches a window's edge and
no other window sees it whole, wider windows are read until its end is seen.
Windows overlap by half, each span is scored by the windows that see it, and for the whole text the set of spans without
overlaps and with the highest total score is kept. Spans of the rules always stay.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sentinela.llm.tagger import KINDS, PAD, Tagger, classes_of, train_tagger

WINDOW = 64
WINDOWS_AT_ONCE = 2048
LONGEST_EMAIL, LONGEST_NUMBER = 400, 48
"""No span is longer: an address has 64 characters, an ``@`` and 255 more, and there may be blanks."""
Span = tuple[str, int, int]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits that failed, so runs are tried once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPACED_EMAIL = re.compile(r"[^\s@]+ ?@ ?[A-Za-z0-9-]+(?: ?\. ?[A-Za-z0-9-]+)+")
"""Blanks stand next to marks only, so a word after the address is none of it."""
ANCHOR = re.compile(r"[0-9@]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    """Leftmost addresses; each ``@`` is looked at once, with all that may stand before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def find_by_rule(text: str) -> list[Span]:
    """Spans of all kinds in order of kind and start; matches that fail a check are dropped."""
    spans = list(find_emails(text))
    if ANCHOR.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) < 40 and 13 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return spans


def made_up_examples(count: int = 3000, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Training windows with invented personal data, and with other numbers that are none."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(pick("aeiounrstldmghcbpäéó") for _ in range(rng.integers(1, 10)))

    def email():
        plain = lambda: "".join(pick("aeiounrstldmghcbpykvwf") for _ in range(rng.integers(2, 13)))
        name = pick((plain() + pick("._-") + plain(), plain() + number(2), plain(), plain() + "." + number(2)))
        host = pick(("mail" + number(1), plain(), plain() + pick(".-") + plain(), ".".join(plain() for _ in range(3))))
        return name + pick(("@", "@", " @ ", "@ ")) + host + pick((".", ".", " . ")) + pick(("com", "org", "example.com", "net"))

    def phone():
        a, b, c = number(3), number(3), number(4)
        return pick((f"+{pick('1234')} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{number(2)} {a} {b}{c}", f"+{number(2)} {a} {b} {c}"))

    def card():
        return pick(("", "", "", " ", "-", ".")).join(number(4) for _ in range(4))

    def ip():
        return ".".join(str(rng.integers(0, 256)) for _ in range(4))

    def other():
        return pick((
            f"20{number(2)}-0{number(1)}-1{number(1)}", f"1{number(1)}:{number(2)}", f"version {number(1)}.{number(1)}", f"${number(1)},{number(3)}.{number(2)}",
            number(rng.integers(1, 7)), f"{number(1)}.{number(1)}.{number(1)}", 'token = "' + "".join(pick("0123456789abcdef") for _ in range(40)) + '"', f"@{word()}", f"{number(2)}%",
        ))

    kinds = {"email": email, "ip": ip, "card": card, "phone": phone}
    examples = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.integers(0, 8)))[: rng.integers(0, 40)], []
        while len(text) < WINDOW:
            text += pick((" ", " ", "\n", ". ", ", ", "."))
            choice = rng.random()
            if choice < 0.3:
                kind = pick(KINDS)
                value = kinds[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + pick((" ", " ", " ", "!! ", ". ", "\n", ", "))
            else:
                text += other() if choice < 0.5 else word().capitalize() if choice < 0.6 else word()
        examples.append((text[:WINDOW], [(k, s, min(e, WINDOW)) for k, s, e in spans if s < WINDOW]))
    return examples


@cache
def default_tagger() -> Tagger:
    """The tagger trained on :func:`made_up_examples`, once per Python process."""
    return train_tagger(made_up_examples())


def _window_starts(text: str) -> list[int]:
    """Starts of windows, half a window apart, that cover every digit and ``@`` with text around it."""
    half, starts, covered = WINDOW // 2, [], -1
    anchor = ANCHOR.search(text)
    while anchor:
        at = anchor.start()
        start = max(at - half, 0) if not starts or at - half > starts[-1] + half else starts[-1] + half
        starts.append(start)
        # anchors in the first half of this window are seen whole here or in the window before
        anchor = ANCHOR.search(text, max(start + half, at + 1 if at >= start + half else 0))
    return starts


def _plausible(kind: str, value: str) -> bool:
    """Whether a tagged stretch can be what its tag says."""
    count = len(digits(value))
    if kind == "email":
        return "@" in value.strip("@ ") and "." in value.partition("@")[2].strip(". ")
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= count <= 19 and passes_luhn(digits(value)) if kind == "card" else 9 <= count <= 15


def best_without_overlap(spans: list[tuple[float, Span]]) -> list[Span]:
    """The spans without overlaps whose scores add up to most."""
    spans = sorted(spans, key=lambda s: (s[1][2], s[1][1], s[1][0]))
    ends = [s[2] for _, s in spans]
    best: list[tuple[float, int, int]] = [(0.0, -1, -1)]  # total, span taken last, state before it
    for n, (score, (_, start, _)) in enumerate(spans):
        before = bisect.bisect_right(ends, start, 0, n)
        best.append(max(best[-1], (best[before][0] + score, n, before), key=lambda b: b[0]))
    chosen, at = [], len(spans)
    while at:
        if best[at] == best[at - 1]:
            at -= 1
        else:
            _, n, at = best[at]
            chosen.append(spans[n][1])
    return chosen[::-1]


def _read_windows(
    texts: list[str], windows: list[tuple[int, int]], width: int, tagger: Tagger, found: dict[int, dict[Span, float]]
) -> list[tuple[int, int, int, int]]:
    """Add the spans that windows see whole to ``found``; return text, window start and bounds of those cut off."""
    cut, at_once = [], max(WINDOWS_AT_ONCE * WINDOW // width, 1)
    for k in range(0, len(windows), at_once):
        part = windows[k : k + at_once]
        x = np.full((width, len(part)), PAD, np.uint8)
        for n, (i, start) in enumerate(part):
            own = classes_of(texts[i][start : start + width])
            x[: len(own), n] = own
        tags, lead = tagger.decode(x)
        for n in np.flatnonzero(tags.any(0)):
            i, start = part[n]
            own, at = tags[:, n], 0
            while at < width:
                if own[at] == 0:
                    at += 1
                    continue
                kind, end = (own[at] - 1) // 2, at + 1
                while end < width and own[end] == 2 * kind + 2:
                    end += 1
                span = (KINDS[kind], start + at, start + end)
                if (at == 0 and start > 0) or (end == width and start + end < len(texts[i])):
                    if end - at <= (LONGEST_EMAIL if span[0] == "email" else LONGEST_NUMBER):
                        cut.append((i, start, *span[1:]))
                    at = end
                    continue
                if span[0] == "email" and (address := SPACED_EMAIL.search(texts[i], span[1], span[2])):
                    first, last = address.span()
                    while first and texts[i][first - 1] in LOCAL_CHARS:
                        first -= 1
                    span = ("email", first, last)
                if _plausible(KINDS[kind], texts[i][span[1] : span[2]]):
                    scores = found.setdefault(i, {})
                    scores[span] = max(scores.get(span, 0.0), float(lead[at:end, n].mean()))
                at = end
    return cut


def find_private(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the spans of the rules, and all spans, each by kind and then start."""
    ruled = [find_by_rule(t) for t in texts]
    found: dict[int, dict[Span, float]] = {}
    # each window with the range in which a span is looked for
    windows, width = {(i, start): (start, start + WINDOW) for i, t in enumerate(texts) for start in _window_starts(t)}, WINDOW
    while windows:
        cut = _read_windows(texts, list(windows), width, tagger, found)
        # most cut spans are seen whole by a neighbour, or belong to the rules
        seen = {i: _merged([(s[1], s[2]) for s in (*found.get(i, ()), *ruled[i])]) for i in {i for i, *_ in cut}}
        wider = {}
        for i, start, a, b in cut:
            first, last = windows[i, start]
            if a < last and first < b and not _meets_merged(seen[i], a, b):
                window = i, max(start - width // 2, 0)
                others = wider.get(window, (a, b))
                wider[window] = min(a, others[0]), max(b, others[1])
        windows = wider
        width *= 2
    order = lambda s: (KINDS.index(s[0]), s[1])
    result = []
    for i, rules in enumerate(ruled):
        taken = _merged([(s[1], s[2]) for s in rules])
        clear = [(score, s) for s, score in found.get(i, {}).items() if not _meets_merged(taken, s[1], s[2])]
        result.append((rules, sorted([*rules, *best_without_overlap(clear)], key=order)))
    return result


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that overlap as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _meets_merged(merged: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a range of ``merged`` shares a character with ``start`` to ``end``."""
    at = bisect.bisect_left(merged, (end,)) - 1
    return at >= 0 and merged[at][1] > start


def private_spans(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``(doc_id, by_rule, spans)`` per row: arrays of ``(kind, start, end)`` in characters, end exclusive.

    Both are ordered by kind and start; ``spans`` holds those of the rules and
    the tagger's. Null and empty texts have none.
    """
    model = tagger or default_tagger()
    kind = "array<struct<kind:string,start:long,end:long>>"
    arrow_kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_private([t or "" for t in batch.column("text").to_pylist()], model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([rows(f[n]) for f in found], arrow_kind) for n in (0, 1))],
                names=["doc_id", "by_rule", "spans"],
            )

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(per_batch, f"doc_id long, by_rule {kind}, spans {kind}")


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in brackets; null stays null."""
    model = tagger or default_tagger()

    @F.arrow_udf(StringType())
    def redacted(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        done = []
        for text, (_, spans) in zip(texts, find_private([t or "" for t in texts], model)):
            pieces, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: s[1]):
                # spans of two rules may overlap: what is hidden once stays hidden
                if end > at:
                    pieces += [text[at:start], f"[{kind.upper()}]"] if start >= at else []
                    at = end
            done.append(text if text is None else "".join(pieces) + text[at:])
        return pa.array(done, pa.string())

    return docs.withColumn("text", redacted("text"))
