"""The queries over whole tables against plain Python that follows their definitions step by step."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sentinela.llm import decontamination, queries
from tests.llm.test_mixing import plain_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the test: personal data, and numbers that only look like it.
PRIVATE = [
    "write to anna.b@mail.example.org or b@x, at 10.20.30.40 not 300.1.1.1", "card 4111 1111 1111 1111, then 4111 1111 1111 1112",
    "call +49 (30) 1234-5678 now, +1 23", "Zürich: é@ü.de x.y-z@a-b.co.uk. 1.2.3.4.5", "4111-1111-1111-1111 a@b.cd,c@d.ef",
]


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def documents():
    chance = random.Random(3)
    vocabulary = {lang: ["".join(chance.choice(letters) for _ in range(6)) for _ in range(150)] for lang, letters in (("en", "abcdeo"), ("de", "fghijku"))}
    rows = []
    for i in range(240):
        lang = "en" if i % 3 else "de"
        good = i % 2
        words = [chance.choice(vocabulary[lang]) for _ in range(chance.randrange(30, 90))]
        text = " ".join(words).capitalize() + "." if good else "!!! ".join(words[:12]).upper() + " 000 $$$"
        rows.append((i, text, lang, f"s{i % 4}" if i % 7 else None, i))
    rows += [(300 + i, text, "en", "s1", 0) for i, text in enumerate(PRIVATE)]
    rows += [(400, rows[10][1], "en", "s2", 0), (401, rows[10][1].replace(" ", "  "), None, "s2", 0), (402, "12 34", "en", "s0", 0)]
    return rows + [(500, None, None, None, None), (501, "", "de", "s3", 0), (502, "one", "en", "s3", 3), (503, " \t", None, "s3", 2)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_near_duplicates(spark, folder, documents):
    def fingerprint(text: str | None) -> int:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d[0]: fingerprint(d[1]) for d in documents}
    group = {d: d for d in prints}
    while True:
        after = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
        if after == group:
            break
        group = after
    got = queries.near_duplicate_documents(spark, folder).collect()
    assert {tuple(r)[:3] for r in got} == {(d, f"{prints[d]:016x}", group[d]) for d in prints} and len(got) == len(prints)


def test_private_data(spark, folder, documents):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    got = {r.doc_id: r for r in queries.private_data_in_documents(spark, folder).collect()}
    assert len(got) == len(documents)
    for doc_id, text, *_ in documents:
        spans = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        r = got[doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in kinds]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) or not listed


def test_mixed_sources(spark, folder, documents):
    sizes = {d[0]: len(WORD.findall(d[1] or "")) for d in documents}
    source_sizes = defaultdict(int)
    for d in documents:
        source_sizes[d[3]] += sizes[d[0]]
    targets = plain_targets(source_sizes)
    source, taken = {d[0]: d[3] for d in documents}, Counter()
    got = queries.mixed_sources(spark, folder).collect()
    assert len(got) == len(documents)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], source_sizes[s]) and r.target == pytest.approx(targets[s])
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 200 for s in source_sizes)


def test_quality_is_learned_outside_the_held_out_quarter(spark, folder, documents, tmp_path):
    got = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert set(got) == {d[0] for d in documents}
    for r in got.values():
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    unseen = [r for r in got.values() if r.held_out and r.doc_id < 240]
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) > 0.9 * len(unseen)
    # other labels in that quarter change nothing
    labels = [(i, 1 - i % 2 if fold(i, 4) == 2 else i % 2, 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    again = {r.doc_id: r.score for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in got.items()})


def test_languages(spark, folder, documents):
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert set(got) == {d[0] for d in documents}
    assert all(r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert all(got[d[0]].lang_pred == d[2] for d in documents[:240])
    assert {got[i].lang_pred for i in (402, 500, 501, 503)} == {"und"}


def test_base_likelihoods(spark, folder, documents):
    def tokens(text: str | None) -> list[str]:
        return [*WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)})), "\n"]

    counts = Counter(t for d in documents if fold(d[0], 7) != 2 for t in tokens(d[1]))
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in queries.document_likelihoods(spark, folder).collect()}
    assert set(got) == {d[0] for d in documents}
    for doc_id, text, *_ in documents:
        r, own = got[doc_id], tokens(text)
        known = sum(counts[t] > 0 for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(doc_id, 7) == 2, len(own), known, total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0


def test_leaked_items_equal_aligning_everything(spark, folder, documents, tmp_path):
    chance = random.Random(9)
    items = []
    for i in range(0, 200, 7):
        words = (documents[i][1] or "").split()[2 : 2 + chance.randrange(6, 25)]
        for _ in range(chance.randrange(3)):
            words[chance.randrange(len(words))] = "changed"
        items.append((i, " ".join(words)))
    items += [(900, "nothing that any of these texts would ever say aloud"), (901, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    expected = {}
    for doc_id, text, *_ in documents:
        passage = decontamination.plain_words((text or "").encode())
        for item_id, item in items:
            words = decontamination.plain_words((item or "").encode())
            numbers = {w: n for n, w in enumerate(words)}
            score = decontamination.alignment_score(np.array([numbers[w] for w in words]), np.array([numbers.get(w, -1) for w in passage]))
            if words and passage and score >= len(words) - decontamination.allowed_loss(len(words), decontamination.LEAST_SCORE):
                expected[doc_id, item_id] = score / len(words)
    got = {(r.doc_id, r.item_id): r.score for r in queries.leaked_test_items(spark, str(tmp_path)).collect()}
    assert len(expected) > 20 and got == pytest.approx(expected)


def test_nearest_embeddings(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(90, 8)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = vectors.astype(float) @ vectors.astype(float).T
    expected = [
        (q, rank, i) for q in range(0, 90, 20) for rank, i in enumerate(sorted(set(range(90)) - {q}, key=lambda i: (-exact[q, i], i))[:20], 1)
    ]
    got = queries.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == expected
    assert [r.score for r in got] == pytest.approx([exact[q, i] for q, _, i in expected])


def test_main_texts_of_marked_and_plain_pages(spark, tmp_path):
    def page(host: str, n: int, marked: bool) -> tuple[str, str]:
        own = [f"Paragraph {k} of page {n} &amp; more\n words." for k in range(3)]
        body = "".join(f"<p>{t}</p>" for t in own)
        menu = "<nav><a href='/'>Home</a></nav>" if marked else "<div><a href='/'>Home</a> <a href='/x'>News</a></div><div>All rights reserved by us</div>"
        inner = f"<article>{body}</article>" if marked else f"<div>{body}</div>"
        html = f"<html><head><title>x</title><style>p{{}}</style></head><body>{menu}{inner}<footer>Imprint</footer><script>1</script></body></html>"
        return f"https://{host}/news/{n:03}", html, "\n\n".join(f"Paragraph {k} of page {n} & more words." for k in range(3))

    pages = [page(host, n, host == "a.example") for host in ("a.example", "b.example") for n in range(20)]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(pages)] + [(90, None, None), (91, "https://a.example/", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in queries.page_main_texts(spark, str(tmp_path)).collect()}
    expected = {i: text for i, (_, _, text) in enumerate(pages)} | {90: "", 91: ""}
    assert {i: r.text for i, r in got.items()} == expected
    assert all(r.n_chars == len(r.text) for r in got.values())
